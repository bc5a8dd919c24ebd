"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts (two bytes, one byte, none) with the
counts of what followed. A byte that a context has not seen escapes to the
next shorter one, where the bytes already ruled out are left aside, so every
text has an exact code length under each language's frozen counts. The
language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import map_texts, text_slices

#: Positions scored at a time.
STEP = 1 << 19
_LETTER = re.compile("[A-Za-z]")


def _joined(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes of all texts, each after two blanks, and where each begins."""
    parts = [b"  " + t.lower().encode() for t in texts]
    starts = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), np.uint8), starts[:-1]


def _count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        by_lang: dict[str, list[str]] = {}
        for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            b = _joined(texts)[0].astype(np.int32)
            codes, n = np.unique((b[:-2] << 16) | (b[1:-1] << 8) | b[2:], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes)), pa.array(codes), pa.array(n)], ["lang", "code", "n"])


def _shares(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the last axis: seen symbols by count, the rest by the ``shorter`` context."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    seen = counts > 0
    rest = np.where(seen, 0, shorter)
    left = rest.sum(-1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(seen, counts / np.maximum(total + kinds, 1), np.where(left > 0, escape * rest / left, 0))


class LanguageModel:
    """Code lengths in bits of each byte after two others, for each language.

    ``counts`` has lang, code (three bytes) and n. Bytes that the training
    texts lack share one symbol.
    """

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        code = counts["code"].to_numpy()
        known = np.unique(np.concatenate([code >> 16, code >> 8 & 255, code & 255, [32]]))
        self.symbols = np.full(256, len(known), np.int32)
        self.symbols[known] = np.arange(len(known))
        size = self.size = len(known) + 1
        even = np.full(size, 1 / 256)
        even[-1] = max(1, 256 - len(known)) / 256
        bits = np.empty((size ** 3, len(self.langs)), np.float32)
        for k, lang in enumerate(self.langs):
            own = counts[counts["lang"] == lang]
            c = own["code"].to_numpy()
            three = np.zeros((size,) * 3)
            np.add.at(three, (self.symbols[c >> 16], self.symbols[c >> 8 & 255], self.symbols[c & 255]),
                      own["n"].to_numpy())
            two = three.sum(0)
            one = _shares(two.sum(0), even)
            p = _shares(three, np.broadcast_to(_shares(two, one), three.shape))
            bits[:, k] = -np.log2(np.maximum(p, 1e-12)).reshape(-1)
        self.bits = bits

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text (rows) under each language (columns)."""
        data, starts = _joined(texts)
        s = self.symbols[data]
        out = np.zeros((len(texts), len(self.langs)))
        for low in range(0, len(s), STEP):
            at = np.arange(max(low, 2), min(low + STEP, len(s)))
            if not len(at):
                continue
            bits = self.bits[(s[at - 2] * self.size + s[at - 1]) * self.size + s[at]]
            first, last = np.searchsorted(starts, [at[0], at[-1]], "right") - 1
            for skip in (0, 1):  # the two blanks before a text are no part of it
                blanks = starts[first:last + 1] + skip - at[0]
                bits[blanks[(blanks >= 0) & (blanks < len(at))]] = 0
            cuts = np.maximum(starts[first:last + 1] - at[0], 0)
            out[first:last + 1] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior share; ``und`` without a letter."""
        if not self.langs or not texts:
            return ["und"] * len(texts), [0.0] * len(texts)
        bits = self.code_lengths(texts)
        best = bits.argmin(1)
        share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        letters = [bool(_LETTER.search(t)) or any(map(str.isalpha, t)) for t in texts]
        return ([self.langs[b] if has else "und" for b, has in zip(best, letters, strict=True)],
                [float(s) if has else 0.0 for s, has in zip(share, letters, strict=True)])


def train(labelled: DataFrame, docs_per_language: int = 3000) -> LanguageModel:
    """Learn from text and lang of about ``docs_per_language`` whole documents of each language.

    Documents are chosen by a hash of their text. Rows with a null are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return LanguageModel(pd.DataFrame({"lang": [], "code": np.array([], int), "n": np.array([], int)}))
    grain = 1 << 20
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(grain, -(-docs_per_language * grain // n)))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(grain)) < share[F.col("lang")])
    counts = (chosen.mapInArrow(_count_contexts, "lang string, code int, n bigint")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    return LanguageModel(counts.toPandas())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score; null and empty texts are ``und``."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    start: Callable = lambda: held.value.predict
    return map_texts(docs, "lang_pred string, score double", start)
