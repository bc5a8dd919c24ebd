"""Contiguous shards of near-equal bytes that never split equal texts.

Texts are hashed into an ordered line of atomic groups, so equal texts always
share one. A binary search finds the smallest shard capacity for which a
greedy pass over the group sizes needs no more than the wanted shards, and
the line is cut there. The number of groups is a parameter, not a property of
the data, so only that many sizes ever leave the cluster.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import stage

#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Positions that cut ``sizes`` into ``shards`` runs whose largest sum is smallest.

    Among the cuts with that largest sum, each is the nearest to an even split.
    """
    ends = [0, *accumulate(sizes)]
    total, n = ends[-1], len(sizes)

    def reach(start: int, capacity: int) -> int:
        """The last position to which a shard from ``start`` can run."""
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == n

    low, high = max([*sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    earliest = [n]  # from behind: where a cut must lie at least for the rest to fit
    for _ in range(shards - 1):
        rest = ends[earliest[-1]] - low
        earliest.append(next_end(ends, rest))
    cuts, at = [], 0
    for i, least in enumerate(reversed(earliest[1:]), 1):
        even = total * i / shards
        near = bisect_right(ends, even) - 1
        near += near < n and ends[near + 1] - even < even - ends[near]
        at = min(reach(at, low), max(near, least, at))
        cuts.append(at)
    return cuts


def next_end(ends: list[int], value: int) -> int:
    """The first position whose sum is at least ``value``."""
    return bisect_right(ends, value - 1) if value > 0 else 0


def assign_shards(docs: DataFrame, shards: int = 40, groups: int = 1 << 17,
                  cells: int = 1 << 11) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    Shards are numbered from 0, slots run without gaps from 0 in each. A null
    text counts as empty. Slots are numbered within ``cells`` parts of each
    shard and offset by the parts before, so no task ever sorts a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = stage(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group")), "shard-groups")
    sizes = [0] * groups
    for r in placed.groupBy("group").agg(F.sum("size").alias("size")).toLocalIterator():
        sizes[r["group"]] = r["size"]
    cuts = F.array(*(F.lit(c) for c in minimax_cuts(sizes, shards))).cast("array<int>")
    numbered = placed.select(
        "doc_id", "size", "text_crc32",
        F.size(F.filter(cuts, lambda c: c <= F.col("group"))).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).cast("int").alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
               .select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (numbered.withColumn("place", place)
            .join(F.broadcast(offsets), ["shard", "cell"])  # at most shards x cells rows
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place") - 1).cast("long").alias("slot")))
