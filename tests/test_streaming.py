"""Streaming jobs: files arrive in waves, the job restarts, results equal the batch jobs."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import cleaning, press, stats, upsert
from pitchlake.plans.inputs import SourceFolder
from pitchlake.sources.lake import read_table
from pitchlake.streaming import jobs as streams


def _waves(spark, df, run, waves=3):
    root = tempfile.mkdtemp(prefix="pitchlake-stream-")
    landing, target, ck = f"{root}/landing", f"{root}/target", f"{root}/ck"
    for part in df.randomSplit([1.0] * waves, seed=3):
        part.repartition(2).write.mode("append").parquet(landing)
        run(landing, target, ck)
    run(landing, target, ck)  # a restart with nothing new changes nothing
    return target


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_event_streams_equal_batch(spark, odd):
    events = SourceFolder(spark, odd).table("match_events")
    flat = _waves(spark, events, lambda s, t, c: streams.flatten_events_stream(spark, s, t, c, 1))
    batch = cleaning.flatten_events(events)
    assert _rows(read_table(spark, flat).select(*batch.columns)) == _rows(batch)
    et = _waves(spark, events, lambda s, t, c: streams.event_type_stats_stream(spark, s, t, c, 1))
    assert _rows(streams.latest_version(spark, et)) == _rows(stats.event_type_stats(batch))
    ps = _waves(spark, events, lambda s, t, c: streams.player_stats_stream(spark, s, t, c, 1))
    assert _rows(streams.latest_version(spark, ps)) == _rows(stats.player_stats(batch))


def test_fixture_streams_equal_batch(spark, odd):
    folder = SourceFolder(spark, odd)
    matches = folder.table("league_matches")
    fx = _waves(spark, matches, lambda s, t, c: streams.clean_fixtures_stream(spark, s, t, c, 1))
    batch = cleaning.clean_fixtures(matches)
    assert _rows(streams.read_fixtures(spark, fx)) == _rows(batch)
    leagues, countries = folder.table("leagues"), folder.table("countries")
    ls = _waves(spark, matches, lambda s, t, c: streams.league_season_stats_stream(
        spark, s, leagues, countries, t, c, 1))
    expected = stats.league_season_stats(batch, leagues, countries)
    assert _rows(streams.latest_version(spark, ls)) == _rows(expected)
    st = _waves(spark, matches, lambda s, t, c: streams.league_standings_stream(spark, s, t, c, 1))
    assert _rows(streams.latest_version(spark, st)) == _rows(stats.league_standings(batch))


def test_feed_upsert_stream_newest_wins(spark, odd):
    feed = SourceFolder(spark, odd).table("match_feed")
    # deliveries arrive newest first, so older versions land after newer ones
    newest_first = feed.orderBy(F.desc("last_updated"))
    target = _waves(spark, newest_first,
                    lambda s, t, c: streams.feed_upsert_stream(spark, s, t, c, 1), waves=4)
    got = streams.current_matches(spark, target).select(*upsert.CURRENT_COLUMNS)
    assert _rows(got) == _rows(upsert.merge_deliveries(None, feed))
    assert got.count() == feed.select("match_id").distinct().count()


def test_press_streams_equal_batch(spark, odd):
    folder = SourceFolder(spark, odd)
    articles, aliases = folder.table("articles"), folder.table("press_aliases")
    stops = folder.table("stop_words")
    topic = cleaning.topic_news(articles)
    pm = _waves(spark, articles, lambda s, t, c: streams.press_mentions_stream(
        spark, s, aliases, t, c, 1))
    assert _rows(streams.latest_version(spark, pm)) == _rows(press.press_mentions(topic, aliases))
    wf = _waves(spark, articles, lambda s, t, c: streams.word_frequencies_stream(
        spark, s, stops, t, c, 1))
    expected = press.word_frequencies(press.news_articles(topic), stops)
    assert _rows(streams.latest_version(spark, wf)) == _rows(expected)


def test_replayed_batch_rebuilds_its_version(spark, odd):
    feed = SourceFolder(spark, odd).table("match_feed")
    first, second = feed.randomSplit([1.0, 1.0], seed=5)
    root = tempfile.mkdtemp(prefix="pitchlake-stream-")
    landing, target, ck = f"{root}/landing", f"{root}/target", f"{root}/ck"
    first.write.parquet(landing)
    streams.feed_upsert_stream(spark, landing, target, ck)
    done = streams._versions(spark, target)
    # an attempt of the next batch wrote its version, then stopped before the
    # stream recorded the batch as done: the version holds rows of no merge
    stale = upsert.merge_deliveries(None, feed.limit(1)).withColumn("home_team", F.lit("stale"))
    stale.write.parquet(streams._version_path(target, done[-1] + 1))
    second.write.mode("append").parquet(landing)
    streams.feed_upsert_stream(spark, landing, target, ck)
    got = streams.current_matches(spark, target).select(*upsert.CURRENT_COLUMNS)
    assert _rows(got) == _rows(upsert.merge_deliveries(None, feed))


def test_stream_keeps_its_last_two_versions(spark, odd):
    events = SourceFolder(spark, odd).table("match_events")
    root = tempfile.mkdtemp(prefix="pitchlake-stream-")
    events.repartition(5).write.parquet(f"{root}/landing")
    streams.event_type_stats_stream(spark, f"{root}/landing", f"{root}/target", f"{root}/ck", 1)
    assert len(streams._versions(spark, f"{root}/target")) == 2
    got = streams.latest_version(spark, f"{root}/target")
    assert _rows(got) == _rows(stats.event_type_stats(cleaning.flatten_events(events)))


def test_feed_merge_keeps_two_versions_and_its_checkpoint(spark, odd):
    feed = SourceFolder(spark, odd).table("match_feed")
    root = tempfile.mkdtemp(prefix="pitchlake-stream-")
    landing, target = f"{root}/landing", f"{root}/target"
    feed.repartition(5).write.parquet(landing)
    streams.feed_upsert_stream(spark, landing, target, f"{root}/ck", 1)
    assert len(streams._versions(spark, target)) == 2
    with pytest.raises(streams.OtherStream):  # its batches would start at 0 below the versions there
        streams.feed_upsert_stream(spark, landing, target, f"{root}/other", 1)
    got = streams.current_matches(spark, target).select(*upsert.CURRENT_COLUMNS)
    assert _rows(got) == _rows(upsert.merge_deliveries(None, feed))
