"""Explicit schemas of the raw sources and the silver tables.

Raw schemas let readers skip inference passes and keep absent JSON fields as
NULL instead of failing analysis. Sources may carry more columns; bronze
keeps them, silver selects what it needs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _named(*extra: tuple[str, object]) -> StructType:
    return _s(("id", LongType()), ("name", StringType()), *extra)


MATCH_DATABASE = _s(
    ("id", LongType()), ("country_id", LongType()), ("league_id", LongType()),
    ("season", StringType()), ("stage", IntegerType()), ("date", StringType()),
    ("match_api_id", LongType()), ("home_team_api_id", LongType()),
    ("away_team_api_id", LongType()), ("home_team_goal", IntegerType()),
    ("away_team_goal", IntegerType()), ("b365h", DoubleType()), ("b365d", DoubleType()),
    ("b365a", DoubleType()), ("goal", StringType()),
)

TEAM_DATABASE = _s(
    ("id", LongType()), ("team_api_id", LongType()), ("team_fifa_api_id", LongType()),
    ("team_long_name", StringType()), ("team_short_name", StringType()),
)

LEAGUE_DATABASE = _s(("id", LongType()), ("country_id", LongType()), ("name", StringType()))

COUNTRY_DATABASE = _s(("id", LongType()), ("name", StringType()))

MATCH_FEED = _s(
    ("match_id", LongType()), ("match_date", StringType()), ("kick_off", StringType()),
    ("match_week", LongType()), ("home_score", LongType()), ("away_score", LongType()),
    ("home_team", _s(("home_team_id", LongType()), ("home_team_name", StringType()),
                     ("home_team_gender", StringType()))),
    ("away_team", _s(("away_team_id", LongType()), ("away_team_name", StringType()),
                     ("away_team_gender", StringType()))),
    ("competition", _s(("competition_id", LongType()), ("country_name", StringType()),
                       ("competition_name", StringType()))),
    ("season", _s(("season_id", LongType()), ("season_name", StringType()))),
    ("stadium", _named()),
    ("match_status", StringType()), ("last_updated", StringType()),
)

# One event file's records; the match id comes from the file name.
MATCH_EVENT_RECORD = _s(
    ("id", StringType()), ("index", LongType()), ("period", LongType()),
    ("timestamp", StringType()), ("minute", LongType()), ("second", LongType()),
    ("type", _named()), ("possession", LongType()), ("possession_team", _named()),
    ("play_pattern", _named()), ("team", _named()), ("player", _named()),
    ("position", _named()), ("location", ArrayType(DoubleType())),
    ("duration", DoubleType()), ("under_pressure", BooleanType()),
)

MATCH_EVENTS = StructType(MATCH_EVENT_RECORD.fields + [StructField("match_id", LongType(), True)])

ARTICLES = _s(
    ("source", StringType()), ("title", StringType()), ("content", StringType()),
    ("author", StringType()), ("publish_time", StringType()),
)

SILVER_FIXTURES = _s(
    ("id", LongType()), ("country_id", LongType()), ("league_id", LongType()),
    ("season", StringType()), ("stage", IntegerType()), ("date", DateType()),
    ("match_api_id", LongType()), ("home_team_api_id", LongType()),
    ("away_team_api_id", LongType()), ("home_team_goal", IntegerType()),
    ("away_team_goal", IntegerType()), ("total_goals", IntegerType()),
    ("outcome", StringType()), ("year", IntegerType()), ("month", IntegerType()),
)

FIXTURE_COLUMNS = [f.name for f in SILVER_FIXTURES.fields]
