"""Quality rules whose limits adapt to each language and source.

A document is measured natively (shares of symbols, repeated lines, repeated
passages, mean word length). Quantile sketches of the measures are kept per
language and source: counts of values in buckets that grow by a fixed ratio,
so a sketch is a small table, two sketches merge by adding counts, and a
quantile is off by at most that ratio. A document passes if each measure lies
within its group's usual spread. Each group's sketch also holds that of its
language, and each language's that of all documents, with a fixed weight, so
limits move gradually from the language's to the group's own as it grows.

A null text has no words. Null languages and sources form groups of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import SPACE, free_name, let, stage

#: Fewest words of a document that can pass.
MIN_WORDS = 20
#: Most percent of words that may lie in repeated windows.
MAX_REPEATED_PERCENT = 30
#: Words in a window that counts as repeated when found again.
WINDOW = 8

#: Measure -> the least spread taken for it, so that a uniform group tolerates small differences.
MEASURES = {"symbol_share": 0.05, "duplicate_line_share": 0.12, "repeated_share": 0.08,
            "word_length": 0.75}
#: Spreads beyond the quartile at which a measure fails.
FENCE = 3.0
#: Ratio between neighbouring sketch buckets.
GROWTH = 1.02
#: Smallest value that a sketch tells from zero.
SMALLEST = 1e-4


def _repeated_words(words: Column, window: int) -> Column:
    """Words covered by windows found twice or more; windows compare by 64-bit hash."""
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.array_sort(F.transform(F.filter(
            o, lambda x, k: F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(starts, nothing, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                  .otherwise(covered(h)))
    return F.when(F.size(words) >= window, counted).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = {
        "word_chars": lambda w, ls: F.length(F.array_join(w, "")),
        "n_symbols": lambda w, ls: F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": lambda w, ls: F.size(ls) - F.size(F.array_distinct(ls)),
        "n_repeat_words": lambda w, ls: _repeated_words(w, WINDOW),
        "n_lines": lambda w, ls: F.size(ls),
    }
    return let(words, lambda w: let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        *(f(w, ls).cast("long").alias(k) for k, f in n.items()))))


def _shares(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    return {"symbol_share": m["n_symbols"] / words, "duplicate_line_share": m["n_dup_lines"] / lines,
            "repeated_share": m["n_repeat_words"] / words, "word_length": m["word_chars"] / words}


def quantile_sketch(df: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Counts per key, measure and bucket; sketches merge by adding the counts."""
    bucket = lambda v: F.when(v < SMALLEST, 0).otherwise(
        F.ceil(F.log(v / SMALLEST) / math.log(GROWTH)) + 1).cast("int")
    each = F.array(*(F.struct(F.lit(k).alias("measure"), bucket(v).alias("bucket"))
                     for k, v in values.items()))
    return (df.select(*keys, F.explode(each).alias("_e"))
            .groupBy(*keys, F.col("_e.measure").alias("measure"), F.col("_e.bucket").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("count")))


def sketch_quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and measure the number of values and the lower and upper quartile."""
    merged = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("count").alias("count"))
    group = Window.partitionBy(*keys, "measure")
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(
        SMALLEST * F.pow(F.lit(GROWTH), F.col("bucket") - 1.5))
    reached = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
    return (merged.withColumn("upto", F.sum("count").over(group.orderBy("bucket")))
            .withColumn("total", F.sum("count").over(group)).withColumn("value", value)
            .groupBy(*keys, "measure")
            .agg(F.max("total").alias("total"), reached(0.25).alias("low"), reached(0.75).alias("high")))


def with_wider(sketch: DataFrame, keys: list[str], weight: float) -> DataFrame:
    """Each group's sketch with those of wider groups, by the first keys, added as ``weight`` documents in all.

    The widest, of all documents, is added to that of each first key, and so on.
    """
    own = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("count").cast("double").alias("count"))
    if not keys:
        return own
    wider = with_wider(sketch, keys[:-1], weight)
    group = [F.col(k) for k in (*keys[:-1], "measure")]
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*group))
    added = wider.select(*(F.col(k).alias(f"{k}_w") for k in (*keys[:-1], "measure")), "bucket", (weight * share).alias("count"))
    same = F.col("measure") == F.col("measure_w")
    for k in keys[:-1]:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_w"))
    return own.unionByName(own.select(*keys, "measure").distinct().join(added, same).select(own.columns))


def _limits(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the accepted range of each measure."""
    low, high = F.col("low"), F.col("high")
    return sketch_quartiles(sketch, keys).groupBy(*keys).agg(
        *(F.max(F.when(F.col("measure") == k, F.struct(
            (low - FENCE * F.greatest(high - low, F.lit(least))).alias("low"),
            (high + FENCE * F.greatest(high - low, F.lit(least))).alias("high")))).alias(f"{k}_limit")
          for k, least in MEASURES.items()))


def judge(measured: DataFrame, column: str, weight: float = 100) -> DataFrame:
    """Add base_failed and kept to the measures in ``column`` of rows with lang and source.

    ``weight`` is the number of documents that a language counts for in the
    limits of each of its sources. The measured rows are written once, because
    the limits must be known before the first document can be judged.
    """
    m = F.col(column)
    measured = stage(measured, "quality")
    failed = (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    keys = ["g_lang", "g_source"]
    usable = measured.where(~failed).select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), column)
    sketch = stage(quantile_sketch(usable, keys, _shares(m)), "quality-sketch")
    out = measured.join(_limits(with_wider(sketch, keys, weight), keys), F.col("lang").eqNullSafe(F.col("g_lang"))
                        & F.col("source").eqNullSafe(F.col("g_source")), "left")
    kept = ~failed
    for k, v in _shares(m).items():  # every document that has not failed has a group
        kept = kept & F.coalesce(v.between(F.col(f"{k}_limit.low"), F.col(f"{k}_limit.high")), F.lit(True))
    return out.select(*(F.col(f"`{c}`") for c in measured.columns if c != column),
                      m.withField("base_failed", failed).withField("kept", kept).alias(column))


def report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept."""
    judged = judge(docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("quality")),
                   "quality")
    return judged.select("doc_id", *(f"quality.{k}" for k in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    column = free_name(docs, "quality")
    judged = judge(docs.withColumn(column, measures(F.col("text"))), column)
    return judged.where(F.col(column)["kept"]).select(*(F.col(f"`{c}`") for c in docs.columns))
