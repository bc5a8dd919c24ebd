"""The Bronze/Silver/Gold lake run: 21 tables in dependency order under one root.

Bronze copies the seven sources unchanged; silver cleans and flattens four
of them; gold builds eight statistics and press tables, and two cluster
tables. Each table is written once per run, replacing the previous one, with
its row count observed during the write.

Tables are built in waves: the tables of one wave depend only on earlier
waves, so their Spark jobs are submitted together and share the cluster;
the next wave starts when all of them have committed. Small dimension
copies then no longer wait behind the large event table. The three event
statistics roll up from one aggregate of the events at their finest grain
(``_work/event_groups``) and the two fixture statistics from one of the
fixtures (``_work/fixture_groups``), so each is scanned and shuffled once.

A run can be stopped at any point and resumed. After each table's write has
committed, a marker holding its row count is written under
``<root>/_progress/<run id>/``. Resuming keeps the finished tables of the
stopped run up to the first wave with an unfinished table, rebuilds that
wave's unfinished tables and every later wave, so no later step ever reads
a partly written table and no table mixes rows of two attempts.

Every step names the tables it reads. A run can therefore build just some
tables: from the raw sources with all they need (``LakeRun.select``), or one
layer of an existing lake from its stored tables (``refresh_layer``).
"""

from __future__ import annotations

import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import cleaning, clustering, press, stats
from pitchlake.plans.inputs import LakeInputs
from pitchlake.schemas import SILVER_FIXTURES
from pitchlake.sources.lake import (
    path_exists, read_marker, read_table, spread, table_path, write_marker, write_table,
)

log = logging.getLogger(__name__)

BRONZE = ("fixtures", "teams", "leagues", "countries", "matches", "events", "news")
SILVER = ("fixtures", "matches", "events", "news")
GOLD = ("league_season_stats", "team_home_stats", "event_type_stats", "player_stats",
        "player_press", "player_event_stats", "news_articles", "word_frequencies")
MODEL = ("team_clusters", "player_clusters")

# The tables of each layer that can be refreshed alone, as (folder, name).
LAYERS = {
    "bronze": tuple(("bronze", t) for t in BRONZE),
    "silver": tuple(("silver", t) for t in SILVER),
    "gold": tuple(("gold", t) for t in GOLD),
    "clusters": tuple(("gold", t) for t in MODEL),
}

RESULT_SCHEMA = "layer string, table string, rows bigint"
# Intermediate tables shared by several gold tables; not reported as lake tables.
WORK = "_work"

# Read schemas of tables whose partition columns need fixed types.
READ_SCHEMAS = {("silver", "fixtures"): SILVER_FIXTURES}


class LakeStopped(RuntimeError):
    """Raised by a progress callback to stop a run between two tables."""


@dataclass
class Step:
    """One table of a run: its layer, name, builder, lake tables read, partition columns."""
    layer: str
    name: str
    build: Callable[[], DataFrame]
    reads: tuple[tuple[str, str], ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, str]:
        return self.layer, self.name


@dataclass
class LakeRun:
    """One run of the lake under ``root``; ``resume`` continues a stopped run."""

    spark: SparkSession
    inputs: LakeInputs
    root: str
    resume: bool = False
    on_written: Callable[[str, str, int], None] | None = None
    counts: dict[tuple[str, str], int] = field(default_factory=dict)
    silhouettes: dict[str, float | None] = field(default_factory=dict)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        active = read_marker(self.spark, f"{self.root}/_progress/active")
        if self.resume and active:
            self.run_id = active.strip()
        else:
            self.run_id = uuid.uuid4().hex
            write_marker(self.spark, f"{self.root}/_progress/active", self.run_id)
        self._rebuilding = False

    # -- table access ---------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return table_path(self.root, layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, name), READ_SCHEMAS.get((layer, name)))

    def _marker(self, layer: str, name: str) -> str:
        return f"{self.root}/_progress/{self.run_id}/{layer}.{name}"

    def finished_rows(self, step: Step) -> int | None:
        """Rows of ``step``'s table if this run already committed it, else None."""
        done = read_marker(self.spark, self._marker(step.layer, step.name))
        if done is None or not path_exists(
                self.spark, self.path(step.layer, step.name) + "/_SUCCESS"):
            return None
        return int(json.loads(done)["rows"])

    def build(self, step: Step) -> int:
        rows = write_table(step.build(), self.path(step.layer, step.name), step.partition_by)
        write_marker(self.spark, self._marker(step.layer, step.name), json.dumps({"rows": rows}))
        self.counts[(step.layer, step.name)] = rows
        log.info("wrote %s.%s: %d rows", step.layer, step.name, rows)
        if self.on_written is not None:
            self.on_written(step.layer, step.name, rows)
        return rows

    def run_wave(self, wave: list[Step]) -> None:
        """Build a wave's tables concurrently; on resume keep those already committed."""
        todo = []
        for step in wave:
            rows = self.finished_rows(step) if self.resume and not self._rebuilding else None
            if rows is None:
                todo.append(step)
            else:
                self.counts[(step.layer, step.name)] = rows
        if not todo:
            return
        self._rebuilding = True
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            futures = [pool.submit(self.build, step) for step in todo]
        for f in futures:
            f.result()

    # -- layers ---------------------------------------------------------------
    def all_steps(self) -> list[list[Step]]:
        """Every table of the lake, in waves that read only earlier ones."""
        i = self.inputs

        def step(layer, name, make, *reads, partition_by=()):
            """A step whose builder gets the tables it names, read from the lake."""
            return Step(layer, name, lambda: make(*[self.read(*r) for r in reads]), reads,
                        partition_by)

        bronze = [Step("bronze", name, partial(i.open, name)) for name in BRONZE]
        silver = [
            step("silver", "fixtures", cleaning.clean_fixtures, ("bronze", "fixtures"),
                 partition_by=("year", "month")),
            step("silver", "matches", cleaning.flatten_matches, ("bronze", "matches")),
            step("silver", "events", cleaning.flatten_events, ("bronze", "events")),
            step("silver", "news", lambda news: cleaning.topic_news(spread(news), i.keywords),
                 ("bronze", "news")),
        ]
        fixture_groups, event_groups = (WORK, "fixture_groups"), (WORK, "event_groups")
        shared = [
            step(*event_groups, stats.event_groups, ("silver", "events")),
            step(*fixture_groups, stats.fixture_groups, ("silver", "fixtures")),
            step("gold", "news_articles", press.news_articles, ("silver", "news")),
        ]
        statistics = [
            step("gold", "league_season_stats", stats.league_season_stats_from_groups,
                 fixture_groups, ("bronze", "leagues"), ("bronze", "countries")),
            step("gold", "team_home_stats", stats.team_home_stats_from_groups,
                 fixture_groups, ("bronze", "teams")),
            step("gold", "event_type_stats", stats.event_type_stats_from_groups, event_groups),
            step("gold", "player_stats", stats.player_stats_from_groups, event_groups),
            step("gold", "player_event_stats", stats.player_event_stats_from_groups, event_groups),
            step("gold", "word_frequencies",
                 lambda news: press.word_frequencies(news, i.open("stop_words")),
                 ("gold", "news_articles")),
        ]
        derived = [
            step("gold", "player_press",
                 lambda players, news: press.player_press(
                     players, press.press_mentions(news, i.open("aliases"))),
                 ("gold", "player_stats"), ("silver", "news")),
            step("gold", "team_clusters", self._team_clusters, ("gold", "team_home_stats")),
            step("gold", "player_clusters", self._player_clusters, ("gold", "player_stats")),
        ]
        return [bronze, silver, shared, statistics, derived]

    def _team_clusters(self, team_stats: DataFrame) -> DataFrame:
        fit = clustering.team_clustering(team_stats, self.inputs.k, self.inputs.seed)
        self.silhouettes["team_clusters"] = _score(fit)
        return fit.labelled.select(*clustering.TEAM_CLUSTER_COLUMNS)

    def _player_clusters(self, player_stats: DataFrame) -> DataFrame:
        fit = clustering.player_clustering(player_stats, self.inputs.k, self.inputs.seed)
        self.silhouettes["player_clusters"] = _score(fit)
        return fit.labelled.select(*clustering.PLAYER_CLUSTER_COLUMNS)

    def select(self, tables, from_stored: bool = False) -> list[list[Step]]:
        """The waves that build ``tables`` ((layer, name) pairs) and all they read.

        With ``from_stored``, tables of the lake that are not asked for are
        taken as stored; only the shared aggregates are built anew.
        """
        needed, waves = set(tables), []
        for wave in reversed(self.all_steps()):
            chosen = [st for st in wave if st.key in needed]
            needed.update(r for st in chosen for r in st.reads
                          if not from_stored or r[0] == WORK)
            if chosen:
                waves.insert(0, chosen)
        return waves

    def run(self, waves: list[list[Step]]) -> DataFrame:
        """Run the waves in order; one (layer, table, rows) row per table, in wave order."""
        for wave in waves:
            self.run_wave(wave)
        rows = [(*st.key, self.counts[st.key])
                for wave in waves for st in wave if st.layer != WORK]
        return self.spark.createDataFrame(rows, RESULT_SCHEMA)


def _score(fit: clustering.Clustering) -> float | None:
    row = clustering.silhouette(fit.labelled, fit.coords).first()
    log.info("silhouette %s over %s clusters", row["silhouette"], row["clusters"])
    return row["silhouette"]


def run_lake(spark: SparkSession, inputs: LakeInputs, root: str, resume: bool = False,
             on_written: Callable[[str, str, int], None] | None = None) -> DataFrame:
    """Build all 21 tables under ``root``; returns (layer, table, rows) per table."""
    lake = LakeRun(spark, inputs, root, resume=resume, on_written=on_written)
    return lake.run(lake.all_steps())


def refresh_layer(spark: SparkSession, root: str, layer: str,
                  inputs: LakeInputs | None = None) -> DataFrame:
    """Rebuild one layer of the lake under ``root`` from the tables stored there.

    ``layer`` is silver, gold (the eight statistics and press tables) or
    clusters. Tables of other layers are only read. Gold needs ``inputs`` for
    its press aliases and stop words; bronze, for its raw sources. Returns
    (layer, table, rows, refreshed) for every table of the lake.
    """
    def absent(name: str) -> DataFrame:
        raise ValueError(f"refreshing {layer} needs inputs that provide {name}")

    lake = LakeRun(spark, inputs or LakeInputs(absent), root)
    lake.run(lake.select(LAYERS[layer], from_stored=True))
    counts = [lake.read(*key).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(key[0]).alias("layer"), F.lit(key[1]).alias("table"), "rows",
                      F.lit(name == layer).alias("refreshed"))
              for name, tables in LAYERS.items() for key in tables]
    return reduce(DataFrame.union, counts)


# Reference SQL (DuckDB) for the row counts a run reports, over the raw tables.
def _counts_sql(layer: str | None, parts: list[tuple[str, str]]) -> str:
    lead = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {lead}'{name}' AS \"table\", count(*)::BIGINT AS rows FROM ({sql}) AS t_{i}"
        for i, (name, sql) in enumerate(parts))


def _sql_parts():
    from pitchlake.operators import clustering as c
    from pitchlake.operators import press as p
    from pitchlake.operators import stats as s
    bronze = list(zip(BRONZE, [f"SELECT * FROM {t}" for t in (
        "league_matches", "teams", "leagues", "countries", "match_feed", "match_events",
        "articles")]))
    silver = list(zip(SILVER, (cleaning.CLEAN_FIXTURES_SQL, cleaning.FLATTEN_MATCHES_SQL,
                               cleaning.FLATTEN_EVENTS_SQL, cleaning.TOPIC_NEWS_SQL)))
    gold = list(zip(GOLD, (s.LEAGUE_SEASON_STATS_SQL, s.TEAM_HOME_STATS_SQL,
                           s.EVENT_TYPE_STATS_SQL, s.PLAYER_STATS_SQL, p.PLAYER_PRESS_SQL,
                           s.PLAYER_EVENT_STATS_SQL, p.NEWS_ARTICLES_SQL,
                           p.WORD_FREQUENCIES_SQL)))
    model = [("team_clusters", s.TEAM_HOME_STATS_SQL),
             ("player_clusters", c.PLAYER_FEATURE_SCALING_SQL)]
    return bronze, silver, gold, model


_BRONZE_PARTS, _SILVER_PARTS, _GOLD_PARTS, _MODEL_PARTS = _sql_parts()
BRONZE_INGEST_SQL = _counts_sql(None, _BRONZE_PARTS)
SILVER_REFRESH_SQL = _counts_sql(None, _SILVER_PARTS)
GOLD_REFRESH_SQL = _counts_sql(None, _GOLD_PARTS)
MODEL_REFRESH_SQL = _counts_sql(None, _MODEL_PARTS + _GOLD_PARTS[-1:])
LAKE_FULL_RUN_SQL = "\nUNION ALL\n".join([
    _counts_sql("bronze", _BRONZE_PARTS), _counts_sql("silver", _SILVER_PARTS),
    _counts_sql("gold", _GOLD_PARTS + _MODEL_PARTS)])
