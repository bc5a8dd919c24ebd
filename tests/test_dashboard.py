"""The dashboard's tables at a destination of the caller's choice."""

from __future__ import annotations

from pitchlake.operators import reports
from pitchlake.plans import jobs
from tests.conftest import assert_matches_sql

VIEWS = {("leagues", "goals_trend"): reports.GOALS_TREND_SQL, ("leagues", "team_ranking"): reports.TEAM_RANKING_SQL,
         ("leagues", "country_distribution"): reports.COUNTRY_DISTRIBUTION_SQL,
         ("tactics", "player_ranking"): reports.PLAYER_RANKING_SQL, ("press", "top_words"): reports.TOP_WORDS_SQL}


def test_export_replaces_its_views_only(spark, odd, tmp_path):
    (tmp_path / "leagues").mkdir()
    (tmp_path / "leagues" / "notes.txt").write_text("kept")
    for _ in range(2):
        listed = jobs.dashboard_export_job(spark, odd, str(tmp_path)).collect()
    assert len(listed) == 8
    for page, view, rows in listed:
        table = spark.read.parquet(f"{tmp_path}/{page}/{view}")
        assert table.count() == rows
        if (page, view) in VIEWS:
            assert_matches_sql(table, odd, VIEWS[page, view])
    assert (tmp_path / "leagues" / "notes.txt").read_text() == "kept"


def test_command_line_saves_a_job_where_it_is_told(spark, odd, tmp_path):
    from pitchlake.__main__ import main
    main(["job", "goals_trend", "--tables", odd, "--save", f"{tmp_path}/trend"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/trend"), odd, reports.GOALS_TREND_SQL)
