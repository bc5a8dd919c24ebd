"""Physical plans: pushdown, pruning, no Python in the hot paths, one corpus scan."""

from __future__ import annotations

from pitchlake.operators import cleaning, press
from pitchlake.plans import jobs
from pitchlake.plans.inputs import SourceFolder
from tests.conftest import plan_text


def test_event_filter_and_nested_pruning_reach_the_scan(spark, sf001):
    events = cleaning.flatten_events(SourceFolder(spark, sf001).table("match_events"))
    plan = plan_text(events)
    assert "PushedFilters: [IsNotNull(type.name)]" in plan
    assert "type:struct<name:string>" in plan  # only the nested name is read


def test_fixture_filters_pushed(spark, sf001):
    plan = plan_text(cleaning.clean_fixtures(SourceFolder(spark, sf001).table("league_matches")))
    assert "IsNotNull(home_team_goal)" in plan and "IsNotNull(date)" in plan
    assert "b365h" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_udfs_in_batch_jobs(spark, sf001):
    for job in (jobs.league_season_stats_job, jobs.event_type_stats_job,
                jobs.word_frequencies_job, jobs.press_mentions_job, jobs.player_press_folded_job,
                jobs.key_checks_job, jobs.silver_rejects_job):
        plan = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_press_mentions_test_each_text_where_it_is_read(spark, sf001):
    src = SourceFolder(spark, sf001)
    plan = plan_text(press.press_mentions(cleaning.topic_news(src.table("articles")),
                                          src.table("press_aliases")), "simple")
    assert plan.count("articles.parquet") == 1 and "ExistingRDD" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    before_join = plan.split("BroadcastHashJoin [_gram")[1].split("BroadcastExchange")[0]
    assert "articles.parquet" in before_join and "Exchange" not in before_join


def test_word_counts_aggregate_before_shuffle(spark, sf001):
    src = SourceFolder(spark, sf001)
    plan = plan_text(press.word_frequencies(cleaning.topic_news(src.table("articles")),
                                            src.table("stop_words")))
    assert "partial_count" in plan


def test_command_line_job(spark, sf001, capsys):
    from pitchlake.__main__ import main
    main(["job", "goals_trend", "--tables", sf001, "--show", "3"])
    out = capsys.readouterr().out
    assert "goals_per_match" in out and "only showing top 3 rows" in out


def test_year_filter_prunes_fixture_partitions(spark, sf001):
    from pyspark.sql import functions as F
    table = jobs.clean_fixtures_job(spark, sf001)
    one_year = table.filter(F.col("year") == 2015)
    plan = plan_text(one_year)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    whole = table.count()
    per_year = table.groupBy("year").count().collect()
    assert sum(r["count"] for r in per_year) == whole
    assert one_year.count() == next(r["count"] for r in per_year if r["year"] == 2015)
    assert {r["year"] for r in one_year.select("year").distinct().collect()} == {2015}
