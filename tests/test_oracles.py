"""Each job against its reference SQL run by DuckDB over the same source tables."""

from __future__ import annotations

import pytest

from pitchlake.operators import (
    cleaning, clubs, clustering, interest, press, quality, reports, stats, tactics, upsert,
)
from pitchlake.plans import jobs, lake
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.clean_fixtures_job, cleaning.CLEAN_FIXTURES_SQL),
    (jobs.flatten_matches_job, cleaning.FLATTEN_MATCHES_SQL),
    (jobs.flatten_matches_null_outcome_job, cleaning.FLATTEN_MATCHES_NULL_OUTCOME_SQL),
    (jobs.flatten_events_job, cleaning.FLATTEN_EVENTS_SQL),
    (jobs.clean_news_job, cleaning.CLEAN_NEWS_SQL),
    (jobs.topic_news_job, cleaning.TOPIC_NEWS_SQL),
    (jobs.silver_rejects_job, cleaning.SILVER_REJECTS_SQL),
    (jobs.key_checks_job, quality.KEY_CHECKS_SQL),
    (jobs.league_season_stats_job, stats.LEAGUE_SEASON_STATS_SQL),
    (jobs.team_home_stats_job, stats.TEAM_HOME_STATS_SQL),
    (jobs.event_type_stats_job, stats.EVENT_TYPE_STATS_SQL),
    (jobs.player_stats_job, stats.PLAYER_STATS_SQL),
    (jobs.player_event_stats_job, stats.PLAYER_EVENT_STATS_SQL),
    (jobs.outcome_shares_job, stats.OUTCOME_SHARES_SQL),
    (jobs.team_match_stats_job, stats.TEAM_MATCH_STATS_SQL),
    (jobs.league_standings_job, stats.LEAGUE_STANDINGS_SQL),
    (jobs.write_fixtures_partitioned_job, stats.WRITE_FIXTURES_PARTITIONED_SQL),
    (jobs.press_mentions_job, press.PRESS_MENTIONS_SQL),
    (jobs.press_mentions_whole_words_job, press.PRESS_MENTIONS_WHOLE_WORDS_SQL),
    (jobs.player_press_job, press.PLAYER_PRESS_SQL),
    (jobs.player_press_folded_job, press.PLAYER_PRESS_FOLDED_SQL),
    (jobs.news_articles_job, press.NEWS_ARTICLES_SQL),
    (jobs.word_frequencies_job, press.WORD_FREQUENCIES_SQL),
    (jobs.goals_trend_job, reports.GOALS_TREND_SQL),
    (jobs.country_distribution_job, reports.COUNTRY_DISTRIBUTION_SQL),
    (jobs.team_ranking_job, reports.TEAM_RANKING_SQL),
    (jobs.player_ranking_job, reports.PLAYER_RANKING_SQL),
    (jobs.top_words_job, reports.TOP_WORDS_SQL),
    (jobs.team_feature_scaling_job, clustering.TEAM_FEATURE_SCALING_SQL),
    (jobs.player_feature_scaling_job, clustering.PLAYER_FEATURE_SCALING_SQL),
    (jobs.assign_nearest_centre_job, clustering.ASSIGN_NEAREST_CENTRE_SQL),
    (jobs.assigned_silhouette_job, clustering.ASSIGNED_SILHOUETTE_SQL),
    (jobs.team_kmeans_from_start_job, clustering.TEAM_KMEANS_FROM_START_SQL),
    (jobs.pass_network_job, tactics.PASS_NETWORK_SQL),
    (jobs.match_sheets_job, tactics.MATCH_SHEETS_SQL),
    (jobs.press_echo_job, interest.PRESS_ECHO_SQL),
    (jobs.club_dossier_job, clubs.CLUB_DOSSIER_SQL),
    (jobs.match_feed_upsert_job, upsert.MATCH_FEED_UPSERT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, folder_name, job, sql):
    import os
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder_name}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_lake_full_run_counts(spark, sf001):
    assert_matches_sql(jobs.lake_full_run_job(spark, sf001), sf001, lake.LAKE_FULL_RUN_SQL)


def test_model_refresh_counts(spark, odd):
    assert_matches_sql(jobs.model_refresh_job(spark, odd), odd, lake.MODEL_REFRESH_SQL)
