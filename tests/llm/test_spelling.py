"""Spelling variants against comparing all pairs of words; the words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitchlake.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words: list[str]) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(words).items() if k >= 3 and len(w) >= 5}
    out, form = {}, {}
    for w in n:
        others = [v for v in n if near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
        out[w] = (n[w], len(others), n.get(form[w]))
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, *out[w])
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdé", "x"])
def test_variants_equal_comparing_all_pairs(spark, letters):
    r = random.Random(len(letters))
    words = []
    for _ in range(250):
        words += ["".join(r.choices(letters, k=r.randint(4, 8)))] * r.choice([1, 3, 3, 6, 7, 14, 30, 60])
    r.shuffle(words)
    rows = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string").repartition(3)
    got = {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in spelling.variants(rows).collect()}
    assert got == expected(words)


def test_runs_of_equal_keys_may_span_batches(spark):
    words = [w for k, w in enumerate(["house", "mouse", "louse", "hose", "houses", "rouse", "douse"]) for _ in range(3 + 5 * k)]
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in spelling.variants(rows).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == expected(words)


def test_words_of_texts(spark):
    texts = [None, "", "Éa-b C'D x9y ÀÉ×", "z" * 20_000, "ab ab"]
    rows = spark.createDataFrame([(i, t, "same") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    got = Counter((x.doc_id, x.word) for x in spelling.text_words(rows).collect())
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    assert got == Counter((i, lower(w)) for i, t in enumerate(texts) for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
