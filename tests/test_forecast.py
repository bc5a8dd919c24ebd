"""Match forecasts from earlier seasons."""

from __future__ import annotations

import pytest

from pitchlake.operators import cleaning, forecast
from pitchlake.plans.inputs import SourceFolder

FIXTURES = "id long, season string, home_team_api_id long, away_team_api_id long, outcome string"


def test_only_earlier_seasons_count(spark):
    rows = [(1, "2019/2020", 1, 2, "home"), (2, "2019/2020", 1, 2, "home"), (3, "2019/2020", 2, 1, "draw"),
            (4, "2020/2021", 1, 2, "away"), (5, "2020/2021", 8, 9, "away")]
    made = forecast.match_forecast(spark.createDataFrame(rows, FIXTURES), prior_matches=6)
    got = {r["id"]: tuple(r)[1:4] for r in made.collect()}
    # shares of the first season, each outcome counted once more: 3/6, 2/6, 1/6
    assert got[5] == pytest.approx((1 / 2, 1 / 3, 1 / 6))
    assert got[4] == pytest.approx(((2 + 2 + 3) / 10, 2 / 10, 1 / 10))


def test_a_single_season_or_none_has_no_forecasts(spark):
    one = spark.createDataFrame([(1, "2019/2020", 1, 2, "home")], FIXTURES)
    assert forecast.match_forecast(one).count() == 0
    assert forecast.match_forecast(one.limit(0)).count() == 0


def test_forecasts_are_no_worse_than_plain_shares(spark, sf001):
    fixtures = cleaning.clean_fixtures(SourceFolder(spark, sf001).table("league_matches"))
    row = forecast.forecast_quality(forecast.match_forecast(fixtures)).first()
    assert row["matches"] > 100 and row["loss"] <= 1.02 * row["plain_loss"]
