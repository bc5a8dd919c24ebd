"""The raw inputs of the lake and where they come from.

A deployment reads the match database over JDBC, the feed and event JSON and
the press CSV (see ``pitchlake.sources``). The same inputs can also come
from a folder holding one Parquet table per source, named
``<table>.parquet``: league_matches, teams, leagues, countries, match_feed,
match_events, articles, press_aliases and stop_words.

A source is opened only when a table that reads it is built, so refreshing a
few tables needs only their own sources.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake import schemas
from pitchlake.operators.cleaning import TOPIC_KEYWORDS
from pitchlake.sources import database, files
from pitchlake.sources.lake import spread

# Source table behind each input of the lake.
SOURCE_TABLES = {
    "fixtures": "league_matches",
    "teams": "teams",
    "leagues": "leagues",
    "countries": "countries",
    "matches": "match_feed",
    "events": "match_events",
    "news": "articles",
    "aliases": "press_aliases",
    "stop_words": "stop_words",
}


@dataclass
class LakeInputs:
    """The raw sources and parameters of one lake run.

    ``open`` returns a source by its input name: one of the seven bronze
    tables, ``aliases`` (press aliases to count and link) or ``stop_words``
    (words the word count leaves out).
    """
    open: Callable[[str], DataFrame]
    keywords: tuple[str, ...] = TOPIC_KEYWORDS
    k: int = 3
    seed: int = 42


class SourceFolder:
    """Reads the raw tables of a folder of Parquet files named after the sources."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def articles(self) -> DataFrame:
        """The press corpus, spread over the cores before any text work."""
        return spread(self.table("articles"))

    def inputs(self) -> LakeInputs:
        return LakeInputs(lambda name: self.table(SOURCE_TABLES[name]))


def names_frame(spark: SparkSession, values, column: str) -> DataFrame:
    """A one-column parameter table (aliases, stop words) from a Python list."""
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def raw_inputs(spark: SparkSession, matches_db: str, feed_json: str, events_dir: str,
               news_csv: str, aliases: DataFrame, stop_words: DataFrame,
               num_partitions: int = 8, jdbc_properties: dict[str, str] | None = None,
               quote: str = '"') -> LakeInputs:
    """Lake inputs from the raw formats.

    ``matches_db`` holds the tables Match, Team, League and Country: a JDBC
    address (``jdbc:...``, with ``jdbc_properties`` such as user and driver,
    and the database's identifier ``quote``) or a SQLite file. Each is read in
    ``num_partitions`` key ranges, every column kept. ``feed_json`` is one
    JSON array of match records; ``events_dir`` a folder of
    ``<match_id>.json`` event files; ``news_csv`` the press CSV (or a folder
    of them).
    """
    def table(name, schema):
        if matches_db.startswith("jdbc:"):
            return database.read_jdbc_table(
                spark, matches_db, f"{quote}{name}{quote}", schema, "id", num_partitions,
                jdbc_properties, quote, all_columns=True)
        return database.read_sqlite_table(spark, matches_db, name, schema, "id", num_partitions,
                                          all_columns=True)

    readers = {
        "fixtures": partial(table, "Match", schemas.MATCH_DATABASE),
        "teams": partial(table, "Team", schemas.TEAM_DATABASE),
        "leagues": partial(table, "League", schemas.LEAGUE_DATABASE),
        "countries": partial(table, "Country", schemas.COUNTRY_DATABASE),
        "matches": partial(files.read_feed_json, spark, feed_json),
        "events": partial(files.read_event_files, spark, events_dir),
        "news": partial(files.read_articles_csv, spark, news_csv),
        "aliases": lambda: aliases,
        "stop_words": lambda: stop_words,
    }
    return LakeInputs(lambda name: readers[name]())
