"""Streaming lake jobs: new source files are cleaned, counted and merged as they land.

Every job reads a folder of arriving Parquet files with an explicit schema
and keeps its progress in ``checkpoint``, so it can be stopped and started
again at any time without losing or doubling rows:

* silver tables (events, fixtures) are appended through Spark's file sink,
  which commits each micro-batch exactly once;
* gold statistics keep exact sums and counts in the streaming state and
  round means only when the table is written; each micro-batch writes the
  complete current result as a new table version, so replaying a batch
  after a failure writes the same version again and readers never see a
  half-written table (``latest_version``);
* the current matches table and the mention counts are merged per
  micro-batch into a new version named after the batch, built from the
  latest earlier version, so a replayed batch rebuilds the same version.

By default a job processes everything available and stops
(``availableNow``); pass ``processing_time`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pitchlake.functions.aggregates import mean_parts, round_mean_of_parts
from pitchlake.operators import cleaning, press, stats, upsert
from pitchlake.schemas import ARTICLES, MATCH_DATABASE, MATCH_EVENTS, MATCH_FEED, SILVER_FIXTURES
from pitchlake.sources.lake import (
    list_children, path_exists, read_marker, read_table, remove_path, write_marker, write_table,
)
from pitchlake.streaming.compaction import merge_small_files, read_merged

FIXTURE_PARTITIONS = ("year", "month")


def arriving(spark: SparkSession, folder: str, schema: StructType,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None,
           path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start(path)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    return query


def _replace_each_batch(result: DataFrame, target: str, finish: Callable[[DataFrame], DataFrame],
                        checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """Publish ``finish`` of the complete aggregate as a new version after every batch.

    Readers take the latest committed version (``latest_version``), so they
    never see a half-written table; a replayed batch rewrites its own version.
    """
    versions = _Versions(result.sparkSession, target, checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.write(finish(batch), batch_id)
    return _start(result.writeStream.outputMode("complete").foreachBatch(publish),
                  checkpoint, processing_time)


class OtherStream(ValueError):
    """Raised when a table's versions belong to a stream with another checkpoint."""


class _Versions:
    """Writes a table's versions, one per batch, and removes those of this run but the last two.

    A new checkpoint numbers its batches from 0 again, so readers would go on
    taking the versions of the old one. A table therefore remembers the
    checkpoint it belongs to and refuses any other.
    """

    def __init__(self, spark: SparkSession, target: str, checkpoint: str):
        self.spark, self.target = spark, target
        self.written: list[int] = []
        owner = read_marker(spark, f"{target}/_checkpoint")
        if owner is None and (path_exists(spark, checkpoint) or not _versions(spark, target)):
            write_marker(spark, f"{target}/_checkpoint", checkpoint)
        elif owner != checkpoint:
            raise OtherStream(f"{target} belongs to the stream with checkpoint {owner}")

    def before(self, batch_id: int) -> DataFrame | None:
        """The latest version of an earlier batch."""
        earlier = [v for v in _versions(self.spark, self.target) if v < batch_id]
        return read_table(self.spark, _version_path(self.target, earlier[-1])) if earlier else None

    def write(self, table: DataFrame, batch_id: int) -> None:
        write_table(table, _version_path(self.target, batch_id))
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > 2:
            remove_path(self.spark, _version_path(self.target, self.written.pop(0)))


# -- silver appends -----------------------------------------------------------------

def flatten_events_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append flattened events with a type name to the silver events table."""
    events = arriving(spark, source, MATCH_EVENTS, max_files_per_trigger)
    writer = cleaning.flatten_events(events).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, processing_time, target)


def clean_fixtures_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append cleaned fixtures into the year and month partitions of silver fixtures.

    A late record of an old season lands in its own old partition.
    """
    matches = arriving(spark, source, MATCH_DATABASE, max_files_per_trigger)
    writer = (cleaning.clean_fixtures(matches).writeStream.format("parquet")
              .outputMode("append").partitionBy(*FIXTURE_PARTITIONS))
    return _start(writer, checkpoint, processing_time, target)


def read_fixtures(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of the streamed silver fixtures table, from merged files where there are some."""
    return read_merged(spark, target, SILVER_FIXTURES, FIXTURE_PARTITIONS).select(*cleaning.FIXTURE_COLUMNS)


def compact_fixtures(spark: SparkSession, target: str) -> DataFrame:
    """Merge the small files of each month of the streamed fixtures; rows and files per month."""
    return merge_small_files(spark, target, SILVER_FIXTURES, FIXTURE_PARTITIONS)


# -- gold statistics ----------------------------------------------------------------

def _duration_state():
    """State per group: rows, exact scaled duration sum, timed rows."""
    units, n = mean_parts("duration")
    return [F.count(F.lit(1)).alias("rows"), units.alias("units"), n.alias("timed")]


def event_type_stats_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep gold event_type_stats current as event files arrive."""
    events = cleaning.flatten_events(arriving(spark, source, MATCH_EVENTS, max_files_per_trigger))
    state = events.groupBy("event_type", "team").agg(*_duration_state())

    def finish(df: DataFrame) -> DataFrame:
        return df.select("event_type", "team", F.col("rows").alias("events"),
                         round_mean_of_parts(F.col("units"), F.col("timed")).alias("avg_duration"))
    return _replace_each_batch(state, target, finish, checkpoint, processing_time)


def player_stats_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep gold player_stats current as event files arrive."""
    events = cleaning.flatten_events(arriving(spark, source, MATCH_EVENTS, max_files_per_trigger))
    state = (events.filter(F.col("player").isNotNull()).groupBy("player", "team")
             .agg(*_duration_state()))

    def finish(df: DataFrame) -> DataFrame:
        return df.select("player", "team", F.col("rows").alias("actions"),
                         round_mean_of_parts(F.col("units"), F.col("timed")).alias("avg_duration"))
    return _replace_each_batch(state, target, finish, checkpoint, processing_time)


def league_season_stats_stream(spark: SparkSession, source: str, leagues: DataFrame,
                               countries: DataFrame, target: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               processing_time: str | None = None) -> StreamingQuery:
    """Keep gold league_season_stats current as match records arrive; late ones included."""
    matches = arriving(spark, source, MATCH_DATABASE, max_files_per_trigger)
    fixtures = cleaning.clean_fixtures(matches)
    state = fixtures.groupBy("season", "league_id", "country_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_goals").alias("goals"), F.sum("home_team_goal").alias("home_goals"),
        F.sum("away_team_goal").alias("away_goals"))

    def finish(df: DataFrame) -> DataFrame:
        n = F.col("matches")
        agg = df.select(
            "season", "league_id", "country_id", "matches",
            round_mean_of_parts(F.col("goals"), n, 0).alias("avg_goals"),
            round_mean_of_parts(F.col("home_goals"), n, 0).alias("avg_home_goals"),
            round_mean_of_parts(F.col("away_goals"), n, 0).alias("avg_away_goals"),
            F.col("goals").cast("bigint").alias("total_goals"))
        return stats.with_league_names(agg, leagues, countries)
    return _replace_each_batch(state, target, finish, checkpoint, processing_time)


def league_standings_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep the league tables current as match records arrive; late results included.

    State holds each club's results and goals per season and league; the
    positions are ranked when the table is written.
    """
    matches = arriving(spark, source, MATCH_DATABASE, max_files_per_trigger)
    state = stats.club_points(cleaning.clean_fixtures(matches))
    return _replace_each_batch(state, target, stats.rank_clubs, checkpoint, processing_time)


def word_frequencies_stream(spark: SparkSession, source: str, stop_words: DataFrame,
                            target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep gold word_frequencies current as articles arrive."""
    articles = arriving(spark, source, ARTICLES, max_files_per_trigger)
    news = press.news_articles(cleaning.topic_news(articles))
    state = press.press_words(news).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))

    def finish(df: DataFrame) -> DataFrame:
        return df.join(stop_words.select("word"), "word", "left_anti").select("word", "frequency")
    return _replace_each_batch(state, target, finish, checkpoint, processing_time)


def press_mentions_stream(spark: SparkSession, source: str, aliases: DataFrame, target: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep per-alias mention counts current as articles arrive; zero counts kept.

    Each micro-batch is counted by the batch operator (one pass over the
    batch's articles) and added to the previous version of the table, giving
    the batch's version.
    """
    articles = arriving(spark, source, ARTICLES, max_files_per_trigger)
    versions = _Versions(spark, target, checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = press.press_mentions(cleaning.topic_news(batch), aliases)
        prev = versions.before(batch_id)
        if prev is not None:
            counts = (counts.unionByName(prev).groupBy("alias")
                      .agg(F.sum("mentions").cast("bigint").alias("mentions")))
        versions.write(counts, batch_id)
    return _start(articles.writeStream.foreachBatch(add), checkpoint, processing_time)


# -- current matches ------------------------------------------------------------------

VERSION_PREFIX = "v"


def _versions(spark: SparkSession, target: str) -> list[int]:
    out = []
    for name in list_children(spark, target):
        if name.startswith(VERSION_PREFIX) and name[1:].isdigit() and path_exists(
                spark, f"{target}/{name}/_SUCCESS"):
            out.append(int(name[1:]))
    return sorted(out)


def _version_path(target: str, version: int) -> str:
    return f"{target}/{VERSION_PREFIX}{version:012d}"


def latest_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest committed version of a table written one version per batch, or None."""
    versions = _versions(spark, target)
    if not versions:
        return None
    return read_table(spark, _version_path(target, versions[-1]))


def current_matches(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest committed version of the current matches table, or None."""
    return latest_version(spark, target)


def feed_upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of feed deliveries into the current matches table."""
    feed = arriving(spark, source, MATCH_FEED, max_files_per_trigger)
    versions = _Versions(spark, target, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions.write(upsert.merge_deliveries(versions.before(batch_id), batch), batch_id)
    return _start(feed.writeStream.foreachBatch(merge), checkpoint, processing_time)
