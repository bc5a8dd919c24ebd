"""Report tables behind the dashboard views: trends, shares and rankings.

They read gold tables, which are small aggregates. Grand totals are scalar
subqueries: Spark computes them as a separate one-row aggregate and folds
the value into the projection, with no join and no single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.press import TOPIC_VIEW, WORD_FREQUENCIES_SQL_BODY, WORD_ORDER, top_rows
from pitchlake.operators.sqltext import with_views
from pitchlake.operators.stats import (
    EVENTS_VIEW, FIXTURES_VIEW, LEAGUE_SEASON_STATS_SQL_BODY, PLAYER_STATS_SQL_BODY,
    TEAM_HOME_STATS_SQL_BODY,
)


def goals_trend(league_stats: DataFrame) -> DataFrame:
    """Per season over all leagues: matches, goals and unrounded goals per match."""
    return league_stats.groupBy("season").agg(
        F.sum("matches").cast("bigint").alias("matches"),
        F.sum("total_goals").cast("bigint").alias("total_goals"),
    ).withColumn("goals_per_match", F.col("total_goals") / F.col("matches"))


def country_distribution(league_stats: DataFrame) -> DataFrame:
    """Per country: matches, goals and the country's share of all goals."""
    all_goals = league_stats.agg(F.sum("total_goals")).scalar()
    return league_stats.groupBy("country_id", "country").agg(
        F.sum("matches").cast("bigint").alias("matches"),
        F.sum("total_goals").cast("bigint").alias("total_goals"),
    ).withColumn("goal_share", F.col("total_goals") / all_goals).select(
        "country_id", "country", "matches", "total_goals", "goal_share")


def team_ranking(team_stats: DataFrame, k: int = 10) -> DataFrame:
    """Top k clubs by home goals scored, ties broken by smaller club id."""
    return top_rows(team_stats, ("-total_scored", "team_id"), k).select(
        "rank", "team_id", "team", "total_scored", "home_matches", "avg_scored")


def player_ranking(player_stats: DataFrame, k: int = 10) -> DataFrame:
    """Top k players by actions, ties broken by player then team."""
    return top_rows(player_stats, ("-actions", "player", "team"), k).select(
        "rank", "player", "team", "actions", "avg_duration")


def top_words(frequencies: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties broken by the word."""
    return top_rows(frequencies, WORD_ORDER, k).select("rank", "word", "frequency")


def cluster_shares(clusters: DataFrame, tiers: tuple[str, ...], count_name: str) -> DataFrame:
    """Rows and share of rows per cluster, cluster i named ``tiers[i]``."""
    total = clusters.agg(F.count(F.lit(1))).scalar()
    tier = F.element_at(F.array(*[F.lit(t) for t in tiers]), F.col("cluster") + 1)
    return clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias(count_name)).select(
        "cluster", tier.alias("tier"), count_name, (F.col(count_name) / total).alias("share"))


GOALS_TREND_SQL_BODY = """
SELECT season, sum(matches)::BIGINT AS matches, sum(total_goals)::BIGINT AS total_goals,
       sum(total_goals) / sum(matches) AS goals_per_match
FROM league_season_stats GROUP BY season
"""

COUNTRY_DISTRIBUTION_SQL_BODY = """
SELECT country_id, country, sum(matches)::BIGINT AS matches,
       sum(total_goals)::BIGINT AS total_goals,
       sum(total_goals) / (SELECT sum(total_goals) FROM league_season_stats) AS goal_share
FROM league_season_stats GROUP BY country_id, country
"""

TEAM_RANKING_SQL_BODY = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_scored DESC, team_id)::INTEGER AS rank,
         team_id, team, total_scored, home_matches, avg_scored FROM team_home_stats)
WHERE rank <= 10
"""

PLAYER_RANKING_SQL_BODY = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY actions DESC, player, team)::INTEGER AS rank,
         player, team, actions, avg_duration FROM player_stats)
WHERE rank <= 10
"""

TOP_WORDS_SQL_BODY = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, word)::INTEGER AS rank, word, frequency
  FROM word_frequencies)
WHERE rank <= 20
"""

_LEAGUE_VIEWS = (FIXTURES_VIEW, ("league_season_stats", LEAGUE_SEASON_STATS_SQL_BODY))
GOALS_TREND_SQL = with_views(GOALS_TREND_SQL_BODY, *_LEAGUE_VIEWS)
COUNTRY_DISTRIBUTION_SQL = with_views(COUNTRY_DISTRIBUTION_SQL_BODY, *_LEAGUE_VIEWS)
TEAM_RANKING_SQL = with_views(TEAM_RANKING_SQL_BODY, FIXTURES_VIEW,
                              ("team_home_stats", TEAM_HOME_STATS_SQL_BODY))
PLAYER_RANKING_SQL = with_views(PLAYER_RANKING_SQL_BODY, EVENTS_VIEW,
                                ("player_stats", PLAYER_STATS_SQL_BODY))
TOP_WORDS_SQL = with_views(TOP_WORDS_SQL_BODY, TOPIC_VIEW,
                           ("word_frequencies", WORD_FREQUENCIES_SQL_BODY))
