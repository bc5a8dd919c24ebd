"""Players who play alike: nearest neighbours by the mix of their actions.

Players are compared by the cosine of their event counts, so only the mix
counts. Players with the same mix are one point. Comparing all points with
each other would take the square of their number. Instead several random
trees cut the points into leaves of near-equal size, by halving them at the
median along the line between two of them; points that are alike end in one
leaf of most trees. Within a leaf all similarities are computed exactly, so a
named neighbour's similarity is always right, and only a neighbour that no
tree keeps close can be missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points compared with each other in a leaf, at most about so many.
LEAF = 2048
#: Trees; each gives a point another chance to meet its neighbours.
TREES = 12
#: Points from which the trees' cuts are learnt.
SAMPLE = 50_000
#: Points of a leaf compared at a time with all others in it.
ROWS = 1024


def action_mixes(events: DataFrame) -> DataFrame:
    """One row per player: player, team, mix (a key) and shares, an array of (event_type, share of the player's events).

    ``events`` is the table of events per player, team and event type. Equal
    ratios of counts give equal shares, and so the same mix.
    """
    by_type = F.sort_array(F.collect_list(F.struct("event_type", "events")))  # one entry per event type
    own = events.groupBy("player", "team").agg(by_type.alias("n"), F.sum("events").alias("total"))
    shares = F.transform("n", lambda x: F.struct(x["event_type"].alias("event_type"), (x["events"] / F.col("total")).alias("share")))
    return own.select("player", "team", F.md5(F.to_json(shares).cast("binary")).alias("mix"), shares.alias("shares"))


class Tree:
    """Halves points again and again; a point's leaf is the number of its way down."""

    def __init__(self, sample: np.ndarray, depth: int, random: np.random.Generator):
        self.lines: list[np.ndarray] = []
        self.cuts: list[np.ndarray] = []
        leaf = np.zeros(len(sample), np.int64)
        for level in range(depth):
            lines, cuts = np.zeros((1 << level, sample.shape[1])), np.zeros(1 << level)
            for node in range(1 << level):
                own = sample[leaf == node]
                if len(own) > 1:
                    a, b = random.choice(len(own), 2, replace=False)
                    lines[node] = own[a] - own[b]
                    cuts[node] = np.median(own @ lines[node])
            self.lines.append(lines)
            self.cuts.append(cuts)
            leaf = self._step(sample, leaf, level)

    def _step(self, points: np.ndarray, leaf: np.ndarray, level: int) -> np.ndarray:
        return 2 * leaf + (np.einsum("ij,ij->i", points, self.lines[level][leaf]) > self.cuts[level][leaf])

    def leaves(self, points: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(points), np.int64)
        for level in range(len(self.lines)):
            leaf = self._step(points, leaf, level)
        return leaf


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of equally long rows as a matrix."""
    return np.asarray(column.flatten()).reshape(-1, size)


def _nearest(size: int, k: int):
    """For each point of a leaf, its ``k`` most similar others in it."""
    def run(group: pa.Table) -> pa.Table:
        keys = np.asarray(group["mix"].combine_chunks().to_numpy(zero_copy_only=False))
        points = _matrix(group["point"].combine_chunks(), size)
        n, most = len(keys), min(k, len(keys) - 1)
        own, other, similarity = [], [], []
        for start in range(0, n if most else 0, ROWS):
            cosine = points[start:start + ROWS] @ points.T
            rows = np.arange(len(cosine))
            cosine[rows, start + rows] = -1
            best = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
            own.append(np.repeat(keys[start:start + ROWS], most))
            other.append(keys[best.ravel()])
            similarity.append(np.take_along_axis(cosine, best, 1).ravel())
        join = lambda parts, t: pa.array(np.concatenate(parts) if parts else [], t)
        return pa.table({"mix": join(own, pa.string()), "other": join(other, pa.string()),
                         "similarity": join(similarity, pa.float64())})

    return run


def nearest_mixes(mixes: DataFrame, k: int, leaf: int = LEAF, trees: int = TREES) -> DataFrame:
    """Rows (mix, other, similarity): each mix's ``k`` most similar others, for rows (mix, shares)."""
    spark = mixes.sparkSession
    kinds = [r[0] for r in mixes.select(F.explode("shares.event_type")).distinct().orderBy("col").collect()]
    count, size = mixes.count(), len(kinds)
    share = F.map_from_entries("shares")
    point = F.array(*(F.coalesce(share[kind], F.lit(0.0)) for kind in kinds)) if kinds else F.array(F.lit(0.0))
    norm = F.sqrt(F.aggregate(point, F.lit(0.0), lambda total, x: total + x * x))
    points = mixes.select("mix", F.transform(point, lambda x: x / norm).alias("point"))
    depth = max(0, int(np.ceil(np.log2(max(1, count) / leaf))))
    sample = points.orderBy("mix").limit(SAMPLE if depth else 0).toArrow()  # mixes are hashes, so these are any
    drawn = _matrix(sample["point"].combine_chunks(), max(1, size))
    grown = [Tree(drawn, depth, np.random.default_rng(t)) for t in range(trees if depth else 1)]
    forest = spark.sparkContext.broadcast(grown)  # bounded by the sample

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("point"), max(1, size))
            for number, tree in enumerate(forest.value):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), number, np.int32)), pa.array(tree.leaves(own)), *batch.columns],
                    ["tree", "leaf", "mix", "point"])

    placed = points.mapInArrow(place, "tree int, leaf long, mix string, point array<double>")
    near = placed.groupBy("tree", "leaf").applyInArrow(_nearest(max(1, size), k), "mix string, other string, similarity double")
    order = Window.partitionBy("mix").orderBy(F.desc("similarity"), "other")
    return (near.groupBy("mix", "other").agg(F.max("similarity").alias("similarity"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place"))


def similar_players(mixes: DataFrame, k: int = 5, leaf: int = LEAF, trees: int = TREES) -> DataFrame:
    """For each player the ``k`` others whose mix is most similar: player, team, rank, other_player, other_team, similarity.

    ``mixes`` comes from ``action_mixes``; it is read several times, so it
    should be stored. A player has fewer rows only if there are fewer others.
    Of a mix that many players share, k + 1 stand for all of them, which
    leaves k others for each.
    """
    name = F.struct("player", "team")
    first = Window.partitionBy("mix").orderBy("player", "team")
    some = (mixes.select("mix", "player", "team", F.row_number().over(first).alias("place")).where(F.col("place") <= k + 1)
            .groupBy("mix").agg(F.sort_array(F.collect_list(name)).alias("players")))
    distinct = mixes.groupBy("mix").agg(F.first("shares").alias("shares"))  # equal within a mix
    near = nearest_mixes(distinct, k, leaf, trees)
    others = (near.join(some.withColumnRenamed("mix", "other"), "other").groupBy("mix")
              .agg(F.collect_list(F.struct((-F.col("similarity")).alias("far"), "other", "players")).alias("near")))
    entry = lambda similarity: lambda p: F.struct(p.alias("p"), similarity.alias("similarity"))
    listed = F.flatten(F.transform(F.sort_array("near"), lambda m: F.transform(
        m["players"], entry(F.least(-m["far"], F.lit(1.0))))))
    choice = some.join(others, "mix", "left").select("mix", F.slice(F.concat(
        F.transform("players", entry(F.lit(1.0))), F.coalesce(listed, F.array())), 1, k + 1).alias("choice"))
    left = F.slice(F.filter("choice", lambda c: ~c["p"].eqNullSafe(name)), 1, k)
    return (mixes.select("mix", "player", "team").join(choice, "mix")
            .select("player", "team", F.posexplode(left).alias("at", "c"))
            .select("player", "team", (F.col("at") + 1).cast("int").alias("rank"), F.col("c.p.player").alias("other_player"),
                    F.col("c.p.team").alias("other_team"), F.col("c.similarity").alias("similarity")))
