"""One row per club that joins its matches, its play and its press."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.press import TOPIC_VIEW, press_mentions
from pitchlake.operators.sqltext import with_views
from pitchlake.operators.stats import CLUB_RESULTS_SQL_BODY, FIXTURES_VIEW, club_results, team_names


def club_dossier(teams: DataFrame, fixtures: DataFrame, events: DataFrame, news: DataFrame) -> DataFrame:
    """Per club: matches and goals, events and shots, and the topic articles that name it.

    Each source is counted per club before the join, so no club's rows meet
    in one task. Clubs that a source does not know have 0 there; clubs of one
    name share its articles.
    """
    clubs = team_names(teams).select(F.col("team_api_id").alias("team_id"), F.trim("team").alias("team"))
    played = club_results(fixtures).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"))
    kind = F.col("type.name")
    acted = events.where(kind.isNotNull()).groupBy(F.col("team.id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(kind == "Shot").alias("shots"))
    names = clubs.where("team != ''").select(F.col("team").alias("alias")).distinct()
    named = press_mentions(news, names).select(F.col("alias").alias("team"), F.col("mentions").alias("articles"))
    counts = ("matches", "goals_for", "goals_against", "events", "shots", "articles")
    return (clubs.join(played, "team_id", "left").join(acted, "team_id", "left").join(named, "team", "left")
            .select("team_id", "team", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)))


# Reference SQL (DuckDB) over the raw tables.
CLUB_DOSSIER_SQL = with_views("""
SELECT c.team_id, c.team, coalesce(p.matches, 0)::BIGINT AS matches,
       coalesce(p.goals_for, 0)::BIGINT AS goals_for,
       coalesce(p.goals_against, 0)::BIGINT AS goals_against,
       coalesce(a.events, 0)::BIGINT AS events, coalesce(a.shots, 0)::BIGINT AS shots,
       (SELECT count(*) FROM topic_news n
        WHERE c.team <> '' AND contains(lower(n.content), lower(c.team)))::BIGINT AS articles
FROM (SELECT team_api_id AS team_id, trim(first(team_long_name ORDER BY id)) AS team
      FROM teams GROUP BY team_api_id) c
LEFT JOIN (SELECT team_id, count(*) AS matches, sum(goals_for) AS goals_for,
                  sum(goals_against) AS goals_against
           FROM club_results GROUP BY team_id) p ON p.team_id = c.team_id
LEFT JOIN (SELECT team.id AS team_id, count(*) AS events, count_if(type.name = 'Shot') AS shots
           FROM match_events WHERE type.name IS NOT NULL GROUP BY ALL) a ON a.team_id = c.team_id
""", FIXTURES_VIEW, TOPIC_VIEW, ("club_results", CLUB_RESULTS_SQL_BODY))
