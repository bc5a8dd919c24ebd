"""Keep the current version of each match from repeated feed deliveries.

Merging is an aggregation by match_id that keeps the row with the greatest
``last_updated`` (ISO text, so text order is time order). The maximum of a
struct compares ``last_updated`` first and the remaining fields after, so
equal timestamps (verbatim repeats) resolve the same way on every run, in
any batch order. Partial aggregation keeps a match delivered many times to
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.cleaning import MATCH_COLUMNS, flatten_matches

CURRENT_COLUMNS = MATCH_COLUMNS + ["last_updated"]


def feed_versions(feed: DataFrame) -> DataFrame:
    """Flattened match-feed deliveries with their ``last_updated`` stamp."""
    return flatten_matches(feed, keep_last_updated=True).select(*CURRENT_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per match_id: its version with the greatest last_updated."""
    rest = [c for c in CURRENT_COLUMNS if c not in ("match_id", "last_updated")]
    best = F.max(F.struct(F.col("last_updated"), *[F.col(c) for c in rest])).alias("v")
    return versions.groupBy("match_id").agg(best).select(
        "match_id", *[F.col(f"v.{c}").alias(c) for c in rest], F.col("v.last_updated"))


def merge_deliveries(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """The current table after merging raw feed ``deliveries`` into ``current``.

    Idempotent: merging the same deliveries again changes nothing, and an
    older delivery never replaces a newer version.
    """
    new = feed_versions(deliveries)
    both = new if current is None else current.select(*CURRENT_COLUMNS).unionByName(new)
    return latest_versions(both).select(*CURRENT_COLUMNS)


MATCH_FEED_UPSERT_SQL = """
SELECT match_id, match_date, kick_off, match_week, home_score, away_score, home_team,
       away_team, competition, season, stadium, total_goals, outcome, last_updated
FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn
  FROM (SELECT match_id, match_date, kick_off, match_week, home_score, away_score,
               home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
               competition.competition_name AS competition, season.season_name AS season,
               stadium.name AS stadium, home_score + away_score AS total_goals,
               CASE WHEN home_score > away_score THEN 'home'
                    WHEN home_score < away_score THEN 'away' ELSE 'draw' END AS outcome,
               last_updated
        FROM match_feed))
WHERE rn = 1
"""
