"""Match forecasts learnt from earlier seasons.

A forecast mixes the home club's record at home with the away club's record
away, both drawn towards the shares of all earlier matches. A club without a
record leaves those shares as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("home", "draw", "away")
#: Matches that the shares of all clubs count for beside a pair's own record.
PRIOR_MATCHES = 50


def _records(matches: DataFrame, club: str, prefix: str) -> DataFrame:
    return matches.groupBy(club).agg(
        *(F.count_if(F.col("outcome") == o).alias(f"{prefix}_{o}") for o in OUTCOMES))


def outcome_prior(matches: DataFrame) -> dict[str, float]:
    """Share of each outcome over all matches, each counted once more than seen; empty without matches."""
    n = matches.agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES)).first().asDict()
    total = sum(n.values())
    return {o: (k + 1) / (total + len(OUTCOMES)) for o, k in n.items()} if total else {}


def match_forecast(fixtures: DataFrame, prior_matches: int = PRIOR_MATCHES) -> DataFrame:
    """Chances of a home win, draw and away win for each match of the latest season.

    Only earlier seasons are learnt from; without any there are no rows. Also
    returned per match: ``plain``, the chance that those seasons' shares give
    to what happened.
    """
    latest = F.lit(fixtures.agg(F.max("season")).first()[0])
    earlier = fixtures.where(F.col("season") < latest)
    shares = outcome_prior(earlier)
    coming = fixtures.where((F.col("season") == latest) & F.lit(bool(shares)))
    joined = (coming.join(_records(earlier, "home_team_api_id", "at_home"), "home_team_api_id", "left")
              .join(_records(earlier, "away_team_api_id", "on_tour"), "away_team_api_id", "left"))
    weight = {o: F.coalesce(f"at_home_{o}", F.lit(0)) + F.coalesce(f"on_tour_{o}", F.lit(0))
              + F.lit(prior_matches * shares.get(o, 0.0)) for o in OUTCOMES}
    total = weight["home"] + weight["draw"] + weight["away"]
    plain = F.coalesce(*(F.when(F.col("outcome") == o, shares.get(o)) for o in OUTCOMES))
    return joined.select("id", *((weight[o] / total).alias(f"p_{o}") for o in OUTCOMES), "outcome",
                         plain.alias("plain"))


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row: matches, and mean -ln(chance given to what happened) of forecasts and of plain shares."""
    given = F.coalesce(*(F.when(F.col("outcome") == o, F.col(f"p_{o}")) for o in OUTCOMES))
    return forecasts.agg(F.count(F.lit(1)).alias("matches"), F.avg(-F.ln(given)).alias("loss"),
                         F.avg(-F.ln("plain")).alias("plain_loss"))
