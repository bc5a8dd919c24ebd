"""Spelling variants: words that differ from a much more frequent one by a single character.

Each word gets an end mark and is rotated to every position. Words that differ
in one character share the rotation that ends in that character, but for the
character itself; a word with one character more shares, without it, a whole
rotation of the shorter word. So the neighbours of a word stand together once
all rotations are sorted. Such a run holds at most one word for each character
of the alphabet, and each run is summed up for its members without pairing
them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of the Latin alphabet with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Marks a word's end within its rotations; words do not hold it.
END = "\x00"


def text_words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of letters in the texts, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """One row (word, n) for each distinct word of at least that length and that many occurrences."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def rotations(counts: DataFrame) -> DataFrame:
    """Rows (key, word, n, kind): what remains of each rotation when one character may differ.

    kind is 0 for a whole rotation, 1 where a character is left out, and 2
    where it equals the one before it: leaving out either gives the same
    shorter word, which counts once.
    """
    i, word = F.col("i"), F.col("word")
    at = lambda start, size: F.substr(word, start, size)
    rest = F.concat(at(i + 1, F.length(word)), F.lit(END), at(F.lit(1), i - 1))
    kind = F.when((i > 1) & (at(i, F.lit(1)) == at(i - 1, F.lit(1))), 2).otherwise(1)
    whole = F.concat(at(i, F.length(word)), F.lit(END), at(F.lit(1), i - 1))
    places = counts.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i"))
    both = F.array(F.struct(whole.alias("key"), F.lit(0).alias("kind")),
                   F.when(i <= F.length(word), F.struct(rest.alias("key"), kind.alias("kind"))))
    return (places.select("word", "n", F.explode(both).alias("r")).where("r is not null")
            .select("r.key", "word", "n", "r.kind"))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a run of equal keys: how many others are near in it, and the most frequent of them.

    A run's rows come in descending n, equal ones by word, so the first of any
    choice is the best.
    """
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            if not held.num_rows:
                continue
        if held is None or not held.num_rows:
            return
        key = held["key"].combine_chunks()
        new = np.ones(len(key), bool)
        new[1:] = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        whole = len(key) if batch is None else starts[-1]  # the last run may go on in the next batch
        if whole:
            yield from _near(held[:whole], starts[starts < whole])
        held = held[whole:]


def _near(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind, place = rows["kind"].to_numpy(), np.arange(rows.num_rows)
    run = np.repeat(np.arange(len(starts)), np.diff([*starts, len(place)]))
    none = len(place)

    def best(choice: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(choice, place, none), starts)[run]

    def count(choice: np.ndarray) -> np.ndarray:
        return np.add.reduceat(choice.astype(np.int64), starts)[run]

    short, cut, once = kind == 0, kind > 0, kind == 1
    first = best(cut)
    replaced = np.where(first == place, best(cut & (first != place)), first)
    near = np.where(short, best(once), np.where(once, np.minimum(replaced, best(short)), replaced))
    number = np.where(short, count(once), count(cut) - 1 + np.where(once, count(short), 0))
    found = np.flatnonzero(number)
    if len(found):
        own, other = rows.take(found), rows.take(near[found])
        yield pa.RecordBatch.from_arrays(
            [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
             for x in (own["word"], other["word"], other["n"], pa.array(number[found]))],
            ["word", "near", "near_n", "number"])


def neighbours(counts: DataFrame) -> DataFrame:
    """Rows (word, n_near, near, near_n) for words one insertion, deletion or replacement from others.

    ``counts`` holds distinct words and their n. near is the most frequent
    neighbour, of equal ones the smallest in code-point order.
    """
    sorted_rows = (rotations(counts).repartition("key")
                   .sortWithinPartitions("key", F.desc("n"), "word"))
    found = sorted_rows.mapInArrow(_scan, "word string, near string, near_n bigint, number bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (found.groupBy("word").agg(F.sum("number").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where the links from each word to its form end.

    Each round doubles how far a word sees. A form is at least twice as
    frequent as its word, so links never close a circle and few rounds are needed.
    """
    now = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        now = stage(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                    "spelling-roots")


def variants(words: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near and form_n.

    ``words`` has one row for each occurrence, in the column word; null counts
    as no word. A word's form is its most frequent neighbour if that is at
    least ``factor`` (2 or more) times as frequent, else null; its root is the
    end of the chain of forms, or itself.
    """
    if factor < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    counts = stage(count_words(words, least_length, least_count), "spelling-words")
    formed = F.col("near_n") >= factor * F.col("n")
    known = stage(counts.join(neighbours(counts), "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")), "spelling-forms")
    ends = roots(known.where("form is not null"))
    return known.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
