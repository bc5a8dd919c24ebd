"""A lake that grows delivery by delivery.

A delivery brings new rows of any of the seven sources. Only those rows are
landed, cleaned and counted. Their counts and exact sums are added to the
stored ones, and the statistics, names and clusters, which are small, are made
from the totals. So the tables equal those of one full run over all rows,
however the rows were divided and whatever came first.

A table is a set of loads, each a folder ``_load=<id>`` that is written once
and never changed. Which loads make up each table stands in a numbered record
under ``<root>/_deliveries``, with the names of the deliveries they hold. The
record of a delivery appears in one step after all its tables are written, so
readers see all of it or nothing. A delivery that was stopped is finished by
adding it again: tables it had already written are kept.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pitchlake import schemas
from pitchlake.operators import cleaning, clustering, press, stats
from pitchlake.plans.inputs import LakeInputs
from pitchlake.plans.lake import LAYERS, READ_SCHEMAS, RESULT_SCHEMA, WORK
from pitchlake.sources.lake import (
    list_children, publish_marker, read_marker, spread, table_path, write_marker, write_table,
)

log = logging.getLogger(__name__)

#: Columns of sources that have delivered nothing yet.
SOURCE_SCHEMAS = {
    "fixtures": schemas.MATCH_DATABASE, "teams": schemas.TEAM_DATABASE,
    "leagues": schemas.LEAGUE_DATABASE, "countries": schemas.COUNTRY_DATABASE,
    "matches": schemas.MATCH_FEED, "events": schemas.MATCH_EVENTS, "news": schemas.ARTICLES,
}
#: Columns by which stored counts are kept; all others are added up.
COUNT_KEYS = {
    "event_groups": ("player", "team", "event_type"),
    "fixture_groups": ("season", "league_id", "country_id", "home_team_api_id"),
    "word_counts": ("word",),
    "alias_counts": ("alias",),
}

Key = tuple[str, str]


@dataclass
class Load:
    """One step's new load: the table, what it is made of, and whether earlier loads stay."""
    key: Key
    reads: tuple[Key, ...]
    build: Callable[[], DataFrame]
    keeps: bool = False
    partition_by: tuple[str, ...] = ()


@dataclass
class Record:
    """What the lake holds: its deliveries, and the loads and rows of every table."""
    number: int = 0
    deliveries: list[str] = field(default_factory=list)
    loads: dict[Key, list[str]] = field(default_factory=dict)
    rows: dict[Key, int] = field(default_factory=dict)

    def text(self) -> str:
        return json.dumps({"deliveries": self.deliveries, "tables": [
            [*key, self.rows[key], self.loads[key]] for key in sorted(self.loads)]})

    @classmethod
    def of(cls, number: int, text: str) -> Record:
        held = json.loads(text)
        return cls(number, held["deliveries"], {(a, b): loads for a, b, _, loads in held["tables"]},
                   {(a, b): rows for a, b, rows, _ in held["tables"]})


class DeliveredLake:
    """The lake under ``root``; ``parameters`` provides the press aliases and stop words."""

    def __init__(self, spark: SparkSession, root: str, parameters: LakeInputs,
                 on_written: Callable[[str, str, int], None] | None = None):
        self.spark, self.root, self.parameters = spark, root.rstrip("/"), parameters
        self.on_written = on_written

    # -- what is stored -----------------------------------------------------------
    def record(self) -> Record:
        """The latest record."""
        names = [n for n in list_children(self.spark, f"{self.root}/_deliveries") if n.endswith(".json")]
        if not names:
            return Record()
        return Record.of(int(names[-1][:-5]), read_marker(self.spark, f"{self.root}/_deliveries/{names[-1]}"))

    def _read(self, key: Key, loads: list[str]) -> DataFrame:
        table = table_path(self.root, *key)
        reader = self.spark.read.option("basePath", table)
        if key in READ_SCHEMAS:
            reader = reader.schema(StructType([*READ_SCHEMAS[key]]).add("_load", StringType()))
        elif key[0] == "bronze":
            reader = reader.option("mergeSchema", True)  # a source may gain columns
        return reader.parquet(*(f"{table}/_load={name}" for name in loads)).drop("_load")

    def table(self, layer: str, name: str) -> DataFrame:
        """A table with the rows of all deliveries."""
        return self._read((layer, name), self.record().loads[layer, name])

    def counts(self) -> DataFrame:
        """One (layer, table, rows) row for each table."""
        rows = self.record().rows
        return self.spark.createDataFrame(
            [(*key, rows[key]) for keys in LAYERS.values() for key in keys if key in rows], RESULT_SCHEMA)

    # -- adding -------------------------------------------------------------------
    def add(self, delivery: str, sources: Mapping[str, DataFrame]) -> DataFrame:
        """Bring the lake up to date with ``sources`` and return each table's row count.

        ``sources`` names bronze tables and may lack any of them. A delivery
        that the lake already holds changes nothing. One delivery is added at
        a time; of two at once, the second to finish fails and can be added again.
        """
        unknown = set(sources) - set(SOURCE_SCHEMAS)
        if unknown:
            raise ValueError(f"no such sources: {sorted(unknown)}")
        before = self.record()
        if delivery not in before.deliveries:
            _Addition(self, before, delivery, sources).run()
        return self.counts()


class _Addition:
    """The work of one delivery on top of the record ``before``."""

    def __init__(self, lake: DeliveredLake, before: Record, delivery: str, sources: Mapping[str, DataFrame]):
        self.lake, self.before, self.delivery, self.sources = lake, before, delivery, sources
        self.new: dict[Key, str] = {}
        self.now = Record(before.number + 1, [*before.deliveries, delivery], dict(before.loads), dict(before.rows))
        # What an earlier attempt wrote counts only on top of the same record.
        self.progress = f"{lake.root}/_deliveries/{self.now.number:012d}-{quote(delivery, safe='')}"

    def fresh(self, key: Key) -> DataFrame:
        """Only this delivery's rows of a table."""
        return self.lake._read(key, [self.new[key]])

    def whole(self, key: Key) -> DataFrame:
        """A table with this delivery's rows."""
        return self.lake._read(key, self.now.loads[key])

    def waves(self) -> list[list[Load]]:
        """Every table's load, in waves that read only earlier ones."""
        given = self.lake.parameters

        def add(key, make, read, partition_by=()):
            """New rows of a table, from the new rows of another."""
            return Load(key, (read,), lambda: make(self.fresh(read)), True, partition_by)

        def count(name, make, read):
            """Stored counts and those of the new rows, added up."""
            key = WORK, name

            def build():
                total = make(self.fresh(read))
                if key in self.before.loads:
                    both = self.lake._read(key, self.before.loads[key]).unionByName(total)
                    total = both.groupBy(*COUNT_KEYS[name]).agg(*(
                        F.sum(c).cast(total.schema[c].dataType).alias(c)
                        for c in total.columns if c not in COUNT_KEYS[name]))
                return total
            return Load(key, (read,), build)

        def make(key, build, *reads):
            """A table made anew from whole ones."""
            return Load(key, reads, lambda: build(*map(self.whole, reads)))

        words = lambda news: press.press_words(news).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
        events, fixtures = (WORK, "event_groups"), (WORK, "fixture_groups")
        return [
            [Load(("bronze", name), (), lambda n=name, s=schema: self._source(n, s), True)
             for name, schema in SOURCE_SCHEMAS.items()],
            [add(("silver", "fixtures"), cleaning.clean_fixtures, ("bronze", "fixtures"), ("year", "month")),
             add(("silver", "matches"), cleaning.flatten_matches, ("bronze", "matches")),
             add(("silver", "events"), cleaning.flatten_events, ("bronze", "events")),
             add(("silver", "news"), lambda news: cleaning.topic_news(spread(news), given.keywords), ("bronze", "news"))],
            [count("event_groups", stats.event_groups, ("silver", "events")),
             count("fixture_groups", stats.fixture_groups, ("silver", "fixtures")),
             count("alias_counts", self._mentions, ("silver", "news")),
             add(("gold", "news_articles"), press.news_articles, ("silver", "news"))],
            [count("word_counts", words, ("gold", "news_articles")),
             make(("gold", "league_season_stats"), stats.league_season_stats_from_groups,
                  fixtures, ("bronze", "leagues"), ("bronze", "countries")),
             make(("gold", "team_home_stats"), stats.team_home_stats_from_groups, fixtures, ("bronze", "teams")),
             make(("gold", "event_type_stats"), stats.event_type_stats_from_groups, events),
             make(("gold", "player_stats"), stats.player_stats_from_groups, events),
             make(("gold", "player_event_stats"), stats.player_event_stats_from_groups, events)],
            [make(("gold", "word_frequencies"), lambda counts: counts.join(
                given.open("stop_words").select("word"), "word", "left_anti"), (WORK, "word_counts")),
             make(("gold", "player_press"), press.player_press, ("gold", "player_stats"), (WORK, "alias_counts")),
             make(("gold", "team_clusters"), lambda teams: clustering.team_clustering(
                 teams, given.k, given.seed).labelled.select(*clustering.TEAM_CLUSTER_COLUMNS), ("gold", "team_home_stats")),
             make(("gold", "player_clusters"), lambda players: clustering.player_clustering(
                 players, given.k, given.seed).labelled.select(*clustering.PLAYER_CLUSTER_COLUMNS), ("gold", "player_stats"))],
        ]

    def _source(self, name: str, schema: StructType) -> DataFrame:
        return self.sources[name] if name in self.sources else self.lake.spark.createDataFrame([], schema)

    def _mentions(self, news: DataFrame) -> DataFrame:
        """Mentions in the new articles; those of aliases new to the lake, in all articles."""
        aliases, key = self.lake.parameters.open("aliases"), (WORK, "alias_counts")
        if key not in self.before.loads:
            return press.press_mentions(news, aliases)
        stored = self.lake._read(key, self.before.loads[key]).select("alias")
        added = aliases.join(stored, "alias", "left_anti")
        counts = press.press_mentions(news, aliases.join(stored, "alias", "left_semi"))
        return counts if added.isEmpty() else counts.union(press.press_mentions(self.whole(("silver", "news")), added))

    def needed(self, load: Load) -> bool:
        """Whether the delivery changes the table, or nothing is stored of it yet."""
        if load.key not in self.before.loads:
            return True
        return load.key[1] in self.sources if load.key[0] == "bronze" else any(r in self.new for r in load.reads)

    def write(self, load: Load) -> None:
        marker = f"{self.progress}/{load.key[0]}.{load.key[1]}"
        done = read_marker(self.lake.spark, marker)
        if done is None:
            name = f"{self.now.number}-{uuid.uuid4().hex[:12]}"
            rows = write_table(load.build(), f"{table_path(self.lake.root, *load.key)}/_load={name}", load.partition_by)
            write_marker(self.lake.spark, marker, json.dumps([name, rows]))
        else:
            name, rows = json.loads(done)
        self.new[load.key] = name
        earlier = load.keeps and load.key in self.before.loads
        self.now.loads[load.key] = [*(self.before.loads[load.key] if earlier else ()), name]
        self.now.rows[load.key] = rows + (self.before.rows[load.key] if earlier else 0)
        log.info("delivery %s: %s.%s now has %d rows", self.delivery, *load.key, self.now.rows[load.key])
        if self.lake.on_written is not None:
            self.lake.on_written(*load.key, self.now.rows[load.key])

    def run(self) -> None:
        for wave in self.waves():
            loads = [load for load in wave if self.needed(load)]
            with ThreadPoolExecutor(max_workers=max(1, len(loads))) as pool:
                for written in [pool.submit(self.write, load) for load in loads]:
                    written.result()
        publish_marker(self.lake.spark, f"{self.lake.root}/_deliveries/{self.now.number:012d}.json", self.now.text())
