"""Near-duplicate groups by an exact Jaccard join on word n-grams.

The overlap of all documents is the product of the sparse document by n-gram
matrix with its transpose. Only what can reach the wanted similarity is
multiplied:

1. N-grams are ordered from rare to frequent by a fixed-size table of counts.
   Two similar documents share several of the first fifth of their n-grams,
   how many follows from their sizes. Shared n-grams are counted per pair and
   pairs below that bound are discarded. Documents that begin with the same
   frequent n-gram are grouped without counting pairs.
2. What is left falls into small groups. Each group's overlaps are multiplied
   out in blocks, and pairs that reach the similarity are linked.

Documents with equal sets are one row of the matrix. No link is lost; copies
are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import key_groups, stage, text_slices
from pitchlake.llm.components import connected_components
from pitchlake.llm.hashing import mix, shingle_sets

#: Counters of the frequency table (4 bytes each).
COUNTERS = 1 << 20
#: Documents in a block of the overlap product.
BLOCK = 512
#: N-grams multiplied at a time.
COLUMNS = 2048


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)


def gram_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often n-grams occur in the whole corpus, by bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in text_slices(batches, 1 << 20):
            sets = shingle_sets([t or "" for t in part.column(0).to_pylist()], size)
            total += np.bincount(_bucket(np.concatenate(sets)), minlength=COUNTERS)
        for start in range(0, COUNTERS, 1 << 16):
            bucket = start + np.flatnonzero(total[start:start + (1 << 16)])
            yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(total[bucket])], ["bucket", "n"])

    sums = (docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket")
            .agg(F.sum("n").alias("n")).toArrow())  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.uint32)
    counts[np.asarray(sums["bucket"])] = np.minimum(np.asarray(sums["n"]), 0xFFFFFFFF)
    return counts


def _first(n, percent: int):
    """How many of ``n`` n-grams are looked at: all that may be missing in a similar set, and more."""
    return n - -(-percent * n // 100) + 1 + n // 20


def _first_column(n: Column, percent: int) -> Column:
    return n - F.ceil(percent * n / 100) + 1 + F.floor(n / 20)


def describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n (n-grams), key (of the set) and its rarest n-grams."""
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, size))  # always 4 x COUNTERS bytes

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in text_slices(batches, 1 << 20):
            sets = shingle_sets([t or "" for t in part.column(1).to_pylist()], size)
            keys, firsts = [], []
            for grams in sets:
                key = int(mix(mix(grams).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams))).view(np.int64)[0])
                keys.append(key)
                if not len(grams) or key in seen:  # one copy's n-grams are enough
                    firsts.append(grams[:0])
                    continue
                seen.add(key)
                rank = counts.value[_bucket(grams)].astype(np.uint64) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF)
                firsts.append(grams[np.argsort(rank, kind="stable")[:_first(len(grams), percent)]])
            ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(g) for g in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(firsts).view(np.int64)))],
                ["doc_id", "n", "key", "first"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id bigint, n bigint, key bigint, first array<bigint>")


def _pairs(frequent: int, percent: int):
    """From n-grams in order, the pairs of sets that share one; frequent ones give a star (n null)."""
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "na", "nb"]

        def star(keys: np.ndarray, hub: int) -> pa.RecordBatch:
            none = pa.nulls(len(keys), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), hub)), none, none], names)

        held = [np.zeros(0, np.int64)] * 3
        hot = hub = None  # the frequent n-gram that the last batch ended in
        for batch in batches:
            gram, key, n = (np.concatenate([h, np.asarray(batch.column(c))]) for h, c in zip(held, ("gram", "key", "n")))
            if hot is not None:
                more = gram == hot
                if more.any():
                    yield star(key[more], hub)
                gram, key, n = gram[~more], key[~more], n[~more]
                if not len(gram):  # it goes on
                    held = [gram, key, n]
                    continue
            yield from cut(gram, key, n, star, names, final=False)
            held, hot, hub = rest(gram, key, n)
            if hot is not None:
                yield star(held[1], hub)
                held = [h[:0] for h in held]
        yield from cut(*held, star, names, final=True)

    def rest(gram, key, n):
        """The rows of the last n-gram, which may go on; and the n-gram with its hub if it is frequent."""
        last = np.searchsorted(gram, gram[-1]) if len(gram) else 0
        held = [gram[last:], key[last:], n[last:]]
        return (held, gram[-1], key[last]) if len(held[0]) > frequent else (held, None, None)

    def cut(gram, key, n, star, names, final):
        if not final and len(gram):
            last = np.searchsorted(gram, gram[-1])
            gram, key, n = gram[:last], key[:last], n[:last]
        if not len(gram):
            return
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (key[1:] != key[:-1])
        gram, key, n = gram[new], key[new], n[new]
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        sizes = np.diff([*starts, len(gram)])
        for at, m in zip(starts[sizes > frequent], sizes[sizes > frequent], strict=True):
            yield star(key[at + 1:at + m], key[at])
        few = np.repeat((sizes > 1) & (sizes <= frequent), sizes)
        gram, key, n = gram[few], key[few], n[few]
        for d in range(1, frequent):
            i = np.flatnonzero(gram[d:] == gram[:-d]) if d < len(gram) else ()
            if not len(i):
                return
            i = i[100 * np.minimum(n[i], n[i + d]) >= percent * np.maximum(n[i], n[i + d])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[i], key[i + d], n[i], n[i + d])], names)

    return pairs


def candidate_groups(described: DataFrame, percent: int) -> DataFrame:
    """Rows (key, cluster): sets that may be similar to another are in one cluster with it."""
    total = described.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = max(64, math.ceil(6 * math.sqrt(total / COUNTERS)))  # stands out from a bucket's other n-grams
    grams = (described.select(F.explode("first").alias("gram"), "key", "n").repartition("gram")
             .sortWithinPartitions("gram", "key"))
    found = grams.mapInArrow(_pairs(frequent, percent), "a bigint, b bigint, na bigint, nb bigint")
    na, nb = F.col("na"), F.col("nb")
    overlap = F.ceil(percent * (na + nb) / (100 + percent))
    least = F.least(_first_column(na, percent) - na + overlap, _first_column(nb, percent) - nb + overlap)
    links = (found.groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))
             .where(na.isNull() | (F.col("shared") >= least)).select("a", "b"))
    return connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("cluster"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other, multiplied block by block."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column = rows[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(sets),) * 2, np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out.astype(np.int64)


def _link_blocks(size: int, percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "block"):
            own = {}
            for part in text_slices(group.to_batches()):
                for grams in shingle_sets([t or "" for t in part.column("text").to_pylist()], size):
                    own[int(mix(mix(grams).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams))).view(np.int64)[0])] = grams
            keys, sets = np.array(list(own)), list(own.values())
            n = np.array([len(s) for s in sets])
            both = overlaps(sets)
            linked = (100 * both >= percent * (n[:, None] + n[None] - both)) & (n[:, None] > 0)
            label = np.arange(len(n))
            while True:
                least = np.minimum(label, np.where(linked, label, len(n)).min(1))
                least = least[least]
                if (least == label).all():
                    break
                label = least
            far = label != np.arange(len(n))
            yield pa.RecordBatch.from_arrays([pa.array(keys[far]), pa.array(keys[label[far]])], ["a", "b"])

    return link


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when their sets of ``size``-word runs (A-Z lower-cased) are
    similar by at least ``percent``; component_id is the smallest doc_id that
    links reach. Texts without words link with nothing. Documents without an
    id are only compared as equal sets.
    """
    described = stage(describe(docs, size, percent), "shingles")
    clusters = stage(candidate_groups(described, percent), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    members = (described.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(clusters, "key")
               .join(blocks, "cluster").withColumn("own", own)
               .select("doc_id", "cluster", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select("doc_id", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("block")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id").select("block", "text")
    links = texts.repartition("block").sortWithinPartitions("block").mapInArrow(
        _link_blocks(size, percent), "a bigint, b bigint")
    roots = connected_components(links).withColumnRenamed("node", "key")
    rooted = (described.select("doc_id", "n", "key").join(roots, "key", "left")
              .select("doc_id", "n", F.coalesce("root", "key").alias("root")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """The documents less all but one, that of the smallest doc_id, of each group of similar ones."""
    groups = similar_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
