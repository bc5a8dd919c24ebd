"""Language-model scores by a hierarchical Pitman-Yor model.

Each word is scored given the word before it. Every preceding word of a
context (such as a language) has a restaurant whose customers are the words
seen after it; its parent is the context's restaurant, which holds all words
seen there. Each of the context's tables sends one customer to the parent
that all contexts share. That parent's own base is diffuse, so a word new to
it falls to one unknown class. A word's probability therefore mixes its count
after the preceding word, its count in the context, its tables in all
contexts, and the chance of a new word.

Counts come from all training documents. Documents are first turned into
entries of a dictionary of their chunk, so that one shuffle of dictionaries,
not of texts, counts the words and brings their probabilities back. Each chunk
then sends its distinct pairs of words, packed by preceding word, to the
restaurants and gets their scores back. Seating is drawn by Gibbs sweeps over
the counted words: within a sweep, the words are seated side by side given the
tables of the sweep before. Probabilities are averaged over the sweeps after
the first.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import stage, text_slices

#: Tokens after which a chunk of documents ends.
CHUNK_TOKENS = 2_000_000
#: Gibbs sweeps; the first is not used.
SWEEPS = 4
#: Concentration of every restaurant.
STRENGTH = 1.0
#: Groups of preceding words whose restaurants are seated together.
GROUPS = 1024

_BAGS = ("chunk string, doc_id bigint, held_out boolean, n_tokens bigint, entries binary, "
         "entry int, context string, word string, n bigint")


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.ChunkedArray, sizes: np.ndarray, kind: type) -> np.ndarray:
    """The values of all rows in one array; ``sizes`` has their number in each row."""
    width = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(pa.decompress(x.as_buffer(), int(n) * width, "zstd", asbytes=True)
                                  for x, n in zip(packed, sizes, strict=True)), kind)


class _Numbered(dict):
    """Gives each new word the next number of a counter shared with other contexts."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        n = self[word] = next(self.numbers)
        return n


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents (sequences of dictionary entries) and of dictionary entries, chunk by chunk."""
    names = [c.split()[0] for c in _BAGS.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(),
             pa.int32(), pa.string(), pa.string(), pa.int64()]

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], k) if c in columns else pa.nulls(size, k)
             for c, k in zip(names, kinds, strict=True)], names)

    def chunk() -> Iterator[pa.RecordBatch]:
        name = uuid.uuid4().hex
        ids, held_out, sizes, entries = zip(*docs, strict=True)
        yield rows(len(docs), chunk=[name] * len(docs), doc_id=ids, held_out=held_out, n_tokens=sizes,
                   entries=list(map(_pack, entries)))
        n = np.bincount(np.concatenate(entries)[np.repeat(~np.array(held_out), sizes)],
                        minlength=sum(map(len, words.values())))
        for context, own in words.items():
            at = np.fromiter(own.values(), np.int32, len(own))
            listed = list(own)
            for low in range(0, len(own), 50_000):
                part = slice(low, low + 50_000)
                size = len(at[part])
                yield rows(size, chunk=[name] * size, entry=at[part], context=[context] * size,
                           word=listed[part], n=n[at[part]])

    docs, words, numbers, tokens = [], {}, count(), 0
    for part in text_slices(batches):
        for doc_id, text, context, held in zip(*(c.to_pylist() for c in part.columns), strict=True):
            listed = [*(text or "").encode().lower().split(), b""]  # with the end
            own = words.setdefault(context, None)
            if own is None:
                own = words[context] = _Numbered(numbers)
            entries = np.fromiter(map(own.__getitem__, listed), np.int32, len(listed))
            docs.append((doc_id, held, len(listed), entries))
            tokens += len(listed)
        if tokens >= CHUNK_TOKENS:
            yield from chunk()
            docs, words, numbers, tokens = [], {}, count(), 0
    if docs:
        yield from chunk()


@dataclass
class Restaurants:
    """What all words share: contexts, their customers and, for each sweep, their tables."""
    contexts: list[str | None]
    customers: np.ndarray
    kinds: int
    discount: float
    tables: list[np.ndarray] = field(default_factory=list)

    def new_table(self, sweep: int) -> np.ndarray:
        """Weight of a new table in each context before the parent's share of the word."""
        return STRENGTH + self.discount * self.tables[sweep]

    def parent_total(self, sweep: int) -> float:
        return STRENGTH + float(self.tables[sweep].sum())

    def unknown(self, sweep: int) -> np.ndarray:
        """Probability of the unknown class in each context, and last in the parent."""
        parent = (STRENGTH + self.discount * self.kinds) / self.parent_total(sweep)
        return np.append(self.new_table(sweep) / (STRENGTH + self.customers), 1.0) * parent


def draw(n: np.ndarray, new_table: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish for its ``n`` customers, one or more.

    ``new_table`` gives the weight of a new table from the dishes' places and
    present tables. Customers come one by one at first, then in groups of an
    eighth of those seated.
    """
    t, seated = np.ones(len(n)), np.ones(len(n), np.int64)
    active = np.flatnonzero(n > 1)
    while len(active):
        s, now = seated[active], t[active]
        step = np.minimum(np.maximum(s // 8, 1), n[active] - s)
        new = new_table(active, now)
        old = np.maximum(s - discount * now, 1e-9)
        drawn = np.where(step == 1, rng.random(len(active)) < new / (new + old), np.minimum(
            rng.poisson(step * new / (new + old + step / 2)), step))
        t[active] = now + drawn
        seated[active] = s + step
        active = active[seated[active] < n[active]]
    return t


def seat(n: np.ndarray, model: Restaurants, sweep: int, before: np.ndarray,
         rng: np.random.Generator) -> np.ndarray:
    """Tables of each word (row) in each context (column), drawn anew for ``n`` customers.

    ``before`` has the tables of the sweep before, which tell how common the
    word is in the other contexts.
    """
    tables = np.minimum(n, 1)
    word, context = np.nonzero(n > 1)
    others = before.sum(1)[word] - before[word, context]
    weight = model.new_table(sweep)[context] / model.parent_total(sweep)
    tables[word, context] = draw(
        n[word, context], lambda at, now: weight[at] * np.maximum(others[at] + now - model.discount, 0),
        model.discount, rng)
    return tables


def _seated(batch: pa.RecordBatch, model: Restaurants, sweeps: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Counts of the batch's words by context, and their tables in each sweep."""
    at = {c: i for i, c in enumerate(model.contexts)}
    found = batch.column("found")
    flat = found.flatten()
    n = np.zeros((batch.num_rows, len(at)), np.int64)
    rows = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
    n[rows, [at[c] for c in flat.field("context").to_pylist()]] = flat.field("n").to_numpy()
    rng = np.random.default_rng(zlib.crc32(batch.column("word")[0].as_py().encode()))
    drawn = [np.minimum(n, 1)]
    for sweep in range(sweeps):
        drawn.append(seat(n, model, sweep, drawn[-1], rng))
    return n, drawn


def learn(entries: DataFrame) -> tuple[DataFrame, Restaurants]:
    """The counted words and the restaurants after all sweeps.

    ``entries`` has context, word and n. Contexts are few, such as languages.
    """
    words = stage(entries.where("n > 0").groupBy("word", "context").agg(F.sum("n").alias("n"))
                  .groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("found"), F.sum("n").alias("n")),
                  "word-counts")
    by = words.select(F.explode("found").alias("f")).groupBy("f.context").agg(
        F.sum("f.n").alias("n"), F.count(F.lit(1)).alias("kinds")).orderBy("context").collect()  # one row a context
    kinds, once, twice = words.agg(F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    model = Restaurants([r["context"] for r in by], np.array([r["n"] for r in by], float), kinds,
                        min(0.95, max(0.05, once / max(1, once + 2 * twice))),
                        [np.array([r["kinds"] for r in by], float)])
    for sweep in range(1, SWEEPS + 1):
        def tables(batches: Iterable[pa.RecordBatch], sweep=sweep) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(model.contexts))
            for batch in batches:
                if batch.num_rows:
                    total += _seated(batch, model, sweep)[1][-1].sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "t"])

        drawn = {r["at"]: r["t"] for r in words.mapInArrow(tables, "at int, t double").groupBy("at")
                 .agg(F.sum("t").alias("t")).collect()}
        model.tables.append(np.array([drawn[i] for i in range(len(by))]))
    return words, model


def probabilities(words: DataFrame, model: Restaurants) -> DataFrame:
    """Rows (word, count, logs): log10 probability in each context, and last in the parent."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, drawn = _seated(batch, model, SWEEPS)
            p = np.zeros((len(n), len(model.contexts) + 1))
            for sweep in range(2, SWEEPS + 1):
                t = drawn[sweep]
                parent = np.maximum(t.sum(1, keepdims=True) - model.discount, 0) / model.parent_total(sweep)
                own = np.maximum(n - model.discount * t, 0) + model.new_table(sweep) * parent
                p += np.hstack([own / (STRENGTH + model.customers), parent])
            logs = np.log10(p / (SWEEPS - 1))
            ends = np.arange(0, logs.size + 1, logs.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.ListArray.from_arrays(pa.array(ends), pa.array(logs.reshape(-1)))],
                ["word", "count", "logs"])

    return words.mapInArrow(rows, "word string, count bigint, logs array<double>")


def followers(restaurant: np.ndarray, n: np.ndarray, base: np.ndarray, discount: float,
              rng: np.random.Generator) -> np.ndarray:
    """Probability of each word in the restaurant of the word before it.

    Each place is one word of one restaurant (numbered from 0) with its ``n``
    customers, none for a pair not seen in training, and its probability
    ``base`` in the parent.
    """
    seen = np.flatnonzero(n)
    customers = np.bincount(restaurant, n)[restaurant]
    new_table = lambda t: (STRENGTH + discount * np.bincount(restaurant, t)[restaurant]) * base
    t, p = np.minimum(n, 1).astype(float), np.zeros(len(n))
    for sweep in range(1, SWEEPS + 1):
        weight = new_table(t)[seen]
        t[seen] = draw(n[seen], lambda at, _, weight=weight: weight[at], discount, rng)
        if sweep > 1:
            p += (n - discount * t + new_table(t)) / (STRENGTH + customers)
    return p / (SWEEPS - 1)


def _chunk_pairs(documents: bool, total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A chunk's distinct pairs of words, packed by group of preceding words, or its documents as places in them.

    ``total`` is the sum of all words' counts, each with one added for the base score.
    """
    def run(entries: pa.Table, docs: pa.Table) -> pa.Table:
        at = entries.column("entry").to_numpy()
        key, count, log = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.zeros(len(at), np.float32)
        for own, c in ((key, "key"), (count, "count"), (log, "log")):
            own[at] = entries.column(c).to_numpy()
        sizes = docs.column("n_tokens").to_numpy()
        ends = np.cumsum(sizes)
        word = _unpack(docs.column("entries"), sizes, np.int32)
        before = np.roll(word, 1)
        before[ends - sizes] = word[ends - 1]  # a text begins after an end
        group = key % GROUPS
        pairs, place = np.unique((group[before] * len(at) + before) * len(at) + word, return_inverse=True)
        if documents:
            places = place.astype(np.int32)
            known = np.add.reduceat((count > 0).astype(np.int64)[word], ends - sizes)
            base = np.add.reduceat(np.log10((count + 1) / total)[word], ends - sizes)
            return docs.select(["of", "doc_id", "held_out", "n_tokens"]).append_column(
                "n_known", pa.array(known)).append_column(
                "base_score", pa.array(base)).append_column(
                "places", pa.array([_pack(np.diff(np.sort(places[b - n:b]), prepend=np.int32(0)))
                                     for b, n in zip(ends, sizes, strict=True)], pa.binary()))
        n = np.bincount(place, np.repeat(~docs.column("held_out").to_numpy(), sizes), len(pairs)).astype(np.int32)
        before, word = pairs // len(at) % len(at), pairs % len(at)
        groups, starts = np.unique(group[before], return_index=True)
        packed = [[_pack(x) for x in np.split(v, starts[1:])] for v in (key[before], key[word], n, log[word])]
        return pa.table([pa.array([docs.column("of")[0].as_py()] * len(groups)), pa.array(groups, pa.int32()),
                         pa.array(np.diff(starts, append=len(pairs)), pa.int32()),
                         *(pa.array(v, pa.binary()) for v in packed)], ["chunk", "part", "size", "before", "word", "n", "log"])

    return run


def _score_pairs(discount: float) -> Callable[[pa.Table], pa.Table]:
    """Scores of the pairs of one group of preceding words, packed as they came."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        sizes = rows.column("size").to_numpy()
        before, word, n, log = (_unpack(rows.column(c), sizes, kind) for c, kind in (
            ("before", np.int64), ("word", np.int64), ("n", np.int32), ("log", np.float32)))
        order = np.lexsort((word, before))
        before, word = before[order], word[order]
        other = np.append(True, before[1:] != before[:-1])
        first = np.flatnonzero(other | np.append(True, word[1:] != word[:-1]))
        p = followers((np.cumsum(other) - 1)[first], np.add.reduceat(n[order].astype(np.int64), first),
                      10.0 ** log[order][first], discount, np.random.default_rng(rows.column("part")[0].as_py()))
        scores = np.empty(len(order), np.float32)
        scores[order] = np.repeat(np.log10(p), np.diff(first, append=len(order)))
        return rows.select(["chunk", "part"]).append_column(
            "scores", pa.array([x.tobytes() for x in np.split(scores, np.cumsum(sizes)[:-1])], pa.binary()))

    return run


def _sum_pairs(pairs: pa.Table, docs: pa.Table) -> pa.Table:
    """Scores of a chunk's documents from the scores of its pairs."""
    scores = np.frombuffer(b"".join(pairs.sort_by("part").column("scores").to_pylist()), np.float32)
    totals = [float(scores[np.cumsum(_unpack([x], [n], np.int32))].sum(dtype=float))
              for x, n in zip(docs.column("places"), docs.column("n_tokens").to_numpy(), strict=True)]
    return docs.select(["doc_id", "held_out", "n_tokens", "n_known", "base_score"]).append_column(
        "score", pa.array(totals, pa.float64()))


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all texts under a model learnt from those that are not held out.

    ``docs`` has doc_id, text, context (string) and held_out. Returns doc_id,
    held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram) and score, both log10. A null
    text has only its end; a context without training uses the shared parent.
    """
    bags = stage(docs.select(F.col("doc_id").cast("long"), "text", "context", F.coalesce("held_out", F.lit(False)))
                 .mapInArrow(_bags, _BAGS), "bags")
    entries = bags.where("entry is not null").select("chunk", "entry", "context", "word", "n")
    words, model = learn(entries)
    tokens = int(model.customers.sum())
    place = F.coalesce(*(F.when(F.col("context").eqNullSafe(F.lit(c)), F.lit(i)) for i, c in enumerate(model.contexts)),
                       F.lit(len(model.contexts)))
    unknown = np.log10(np.mean([model.unknown(s) for s in range(2, SWEEPS + 1)], axis=0)).tolist()
    scored = (entries.join(probabilities(words, model), "word", "left").withColumn("place", place).select(
        "chunk", "entry", F.xxhash64("context", "word").alias("key"), F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce(F.get("logs", "place"), F.get(F.array(*map(F.lit, unknown)), "place")).cast("float").alias("log")))
    texts = bags.where("entry is null").select(F.col("chunk").alias("of"), "doc_id", "held_out", "n_tokens", "entries")
    total = tokens + model.kinds + 1
    chunks = scored.groupBy("chunk").cogroup(texts.groupBy("of"))
    pairs = chunks.applyInArrow(
        _chunk_pairs(False, total), "chunk string, part int, size int, before binary, word binary, n binary, log binary").groupBy(
        "part").applyInArrow(_score_pairs(model.discount), "chunk string, part int, scores binary")
    placed = chunks.applyInArrow(_chunk_pairs(True, total), "of string, doc_id bigint, held_out boolean, n_tokens bigint, "
                                 "n_known bigint, base_score double, places binary")
    summed = pairs.groupBy("chunk").cogroup(placed.groupBy("of")).applyInArrow(
        _sum_pairs, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return summed.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
