"""Silver layer: clean database fixtures, flatten the match feed and events, clean press.

Every operator is a narrow transformation (projection and filter), so it
runs in the scan's stage with no shuffle, and Catalyst pushes the NULL tests,
including those on nested fields, into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.matches import match_outcome, parse_match_date
from pitchlake.functions.text import collapse_whitespace, contains_any_collapsed, trim_spaces
from pitchlake.schemas import FIXTURE_COLUMNS

# Lower-case club and league keywords that put an article on topic.
TOPIC_KEYWORDS = (
    "barcelona", "real madrid", "atletico", "sevilla", "valencia", "laliga", "la liga",
    "espanyol",
)

NEWS_COLUMNS = ["source", "title", "content", "author", "publish_time"]

MATCH_COLUMNS = [
    "match_id", "match_date", "kick_off", "match_week", "home_score", "away_score",
    "home_team", "away_team", "competition", "season", "stadium", "total_goals", "outcome",
]

EVENT_COLUMNS = [
    "id", "index", "period", "minute", "second", "event_type", "team", "player", "position",
    "location", "possession", "possession_team", "play_pattern", "duration", "under_pressure",
]


def clean_fixtures(matches: DataFrame) -> DataFrame:
    """Silver fixtures from database match records.

    Keeps rows with both goals and a valid date (yyyy-MM-dd, optionally with
    a time; anything else drops the row instead of failing), parses the date,
    adds total goals, outcome, year and month. Duplicated match records stay.
    """
    day = parse_match_date(F.col("date"))
    return (
        matches
        .filter(F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull()
                & F.col("date").isNotNull())
        .withColumn("date", day)
        .filter(F.col("date").isNotNull())
        .withColumns({
            "total_goals": F.col("home_team_goal") + F.col("away_team_goal"),
            "outcome": match_outcome(F.col("home_team_goal"), F.col("away_team_goal")),
            "year": F.year("date"),
            "month": F.month("date"),
        })
        .select(*FIXTURE_COLUMNS)
    )


def flatten_matches(feed: DataFrame, null_outcome_when_missing: bool = False,
                    keep_last_updated: bool = False) -> DataFrame:
    """One flat row per delivered match-feed record; nothing is dropped.

    Nested team, competition, season and stadium objects become their names
    (NULL when the object is NULL). By default a missing score gives outcome
    'draw'; ``null_outcome_when_missing`` gives NULL instead.
    """
    home, away = F.col("home_score"), F.col("away_score")
    cols = [
        F.col("match_id"), F.col("match_date"), F.col("kick_off"), F.col("match_week"),
        home, away,
        F.col("home_team.home_team_name").alias("home_team"),
        F.col("away_team.away_team_name").alias("away_team"),
        F.col("competition.competition_name").alias("competition"),
        F.col("season.season_name").alias("season"),
        F.col("stadium.name").alias("stadium"),
        (home + away).alias("total_goals"),
        match_outcome(home, away, null_outcome_when_missing).alias("outcome"),
    ]
    if keep_last_updated:
        cols.append(F.col("last_updated"))
    return feed.select(*cols)


def flatten_events(events: DataFrame) -> DataFrame:
    """Silver events: flattened names, only events whose type has a name."""
    return (
        events
        .filter(F.col("type.name").isNotNull())
        .select(
            "id", "index", "period", "minute", "second",
            F.col("type.name").alias("event_type"),
            F.col("team.name").alias("team"),
            F.col("player.name").alias("player"),
            F.col("position.name").alias("position"),
            "location", "possession",
            F.col("possession_team.name").alias("possession_team"),
            F.col("play_pattern.name").alias("play_pattern"),
            "duration", "under_pressure",
        )
    )


def clean_news(articles: DataFrame) -> DataFrame:
    """Articles with a title and a body; body whitespace collapsed, outer spaces trimmed."""
    return (
        articles
        .filter(F.col("title").isNotNull() & F.col("content").isNotNull())
        .withColumns({
            "content": collapse_whitespace(F.col("content")),
            "title": trim_spaces(F.col("title")),
        })
        .select(*NEWS_COLUMNS)
    )


def on_topic(raw_content, keywords: Iterable[str] = TOPIC_KEYWORDS):
    """The cleaned, lower-cased body contains one of the keywords (plain substring test).

    Tested on the raw body: a keyword split by a line break or several
    spaces matches, as it does once cleaning has left one space.
    """
    return contains_any_collapsed(F.lower(raw_content), [k.lower() for k in keywords])


def topic_news(articles: DataFrame, keywords: Iterable[str] = TOPIC_KEYWORDS) -> DataFrame:
    """Silver news: cleaned articles whose body mentions one of the keywords.

    The keyword test runs on the raw body before cleaning, so off-topic
    articles are dropped without collapsing their whitespace.
    """
    kept = articles.filter(F.col("title").isNotNull() & F.col("content").isNotNull()
                           & on_topic(F.col("content"), keywords))
    return clean_news(kept)


def silver_rejects(fixtures: DataFrame, events: DataFrame, articles: DataFrame,
                   keywords: Iterable[str] = TOPIC_KEYWORDS) -> DataFrame:
    """Rows that silver cleaning drops, counted by source and first failing reason."""
    fx_reason = (
        F.when(F.col("home_team_goal").isNull() | F.col("away_team_goal").isNull(),
               "missing_goals")
        .when(F.col("date").isNull(), "missing_date")
        .when(parse_match_date(F.col("date")).isNull(), "bad_date")
    )
    ev_reason = F.when(F.col("type").isNull() | F.col("type.name").isNull(), "missing_type")
    nw_reason = (
        F.when(F.col("title").isNull() | F.col("content").isNull(), "missing_text")
        .when(~on_topic(F.col("content"), keywords), "off_topic")
    )
    parts = [
        fixtures.select(F.lit("fixtures").alias("source"), fx_reason.alias("reason")),
        events.select(F.lit("events").alias("source"), ev_reason.alias("reason")),
        articles.select(F.lit("news").alias("source"), nw_reason.alias("reason")),
    ]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        rejected.filter(F.col("reason").isNotNull())
        .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))
        .select("source", "reason", "rows")
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
CLEAN_FIXTURES_SQL = r"""
SELECT id, country_id, league_id, season, stage,
       CAST(substr(date, 1, 10) AS DATE) AS date, match_api_id, home_team_api_id,
       away_team_api_id, home_team_goal, away_team_goal,
       home_team_goal + away_team_goal AS total_goals,
       CASE WHEN home_team_goal > away_team_goal THEN 'home'
            WHEN home_team_goal < away_team_goal THEN 'away' ELSE 'draw' END AS outcome,
       CAST(year(CAST(substr(date, 1, 10) AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(substr(date, 1, 10) AS DATE)) AS INTEGER) AS month
FROM league_matches
WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL AND date IS NOT NULL
  AND regexp_matches(date, '^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?$')
  AND try_cast(substr(date, 1, 10) AS DATE) IS NOT NULL
"""

FLATTEN_MATCHES_SQL = """
SELECT match_id, match_date, kick_off, match_week, home_score, away_score,
       home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
       competition.competition_name AS competition, season.season_name AS season,
       stadium.name AS stadium, home_score + away_score AS total_goals,
       CASE WHEN home_score > away_score THEN 'home'
            WHEN home_score < away_score THEN 'away' ELSE 'draw' END AS outcome
FROM match_feed
"""

FLATTEN_MATCHES_NULL_OUTCOME_SQL = """
SELECT match_id, match_date, kick_off, match_week, home_score, away_score,
       home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
       competition.competition_name AS competition, season.season_name AS season,
       stadium.name AS stadium, home_score + away_score AS total_goals,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
            WHEN home_score > away_score THEN 'home'
            WHEN home_score < away_score THEN 'away' ELSE 'draw' END AS outcome
FROM match_feed
"""

FLATTEN_EVENTS_SQL = """
SELECT id, "index", period, minute, second, type.name AS event_type, team.name AS team,
       player.name AS player, position.name AS position, location, possession,
       possession_team.name AS possession_team, play_pattern.name AS play_pattern,
       duration, under_pressure
FROM match_events
WHERE type.name IS NOT NULL
"""

CLEAN_NEWS_SQL = r"""
SELECT source, trim(title, ' ') AS title,
       trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS content,
       author, publish_time
FROM articles
WHERE title IS NOT NULL AND content IS NOT NULL
"""

TOPIC_NEWS_SQL = r"""
SELECT * FROM (""" + CLEAN_NEWS_SQL + r""") c
WHERE lower(content) LIKE '%barcelona%' OR lower(content) LIKE '%real madrid%'
   OR lower(content) LIKE '%atletico%' OR lower(content) LIKE '%sevilla%'
   OR lower(content) LIKE '%valencia%' OR lower(content) LIKE '%laliga%'
   OR lower(content) LIKE '%la liga%' OR lower(content) LIKE '%espanyol%'
"""

SILVER_REJECTS_SQL = r"""
WITH fx AS (
  SELECT CASE WHEN home_team_goal IS NULL OR away_team_goal IS NULL THEN 'missing_goals'
              WHEN date IS NULL THEN 'missing_date'
              WHEN NOT regexp_matches(date, '^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?$')
                   OR try_cast(substr(date, 1, 10) AS DATE) IS NULL THEN 'bad_date' END AS reason
  FROM league_matches),
ev AS (SELECT CASE WHEN type IS NULL OR type.name IS NULL THEN 'missing_type' END AS reason
       FROM match_events),
nw AS (
  SELECT CASE WHEN title IS NULL OR content IS NULL THEN 'missing_text'
              WHEN NOT (c LIKE '%barcelona%' OR c LIKE '%real madrid%' OR c LIKE '%atletico%'
                        OR c LIKE '%sevilla%' OR c LIKE '%valencia%' OR c LIKE '%laliga%'
                        OR c LIKE '%la liga%' OR c LIKE '%espanyol%') THEN 'off_topic' END AS reason
  FROM (SELECT *, lower(trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')) AS c
        FROM articles))
SELECT 'fixtures' AS source, reason, count(*) AS rows FROM fx WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'events', reason, count(*) FROM ev WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'news', reason, count(*) FROM nw WHERE reason IS NOT NULL GROUP BY reason
"""
