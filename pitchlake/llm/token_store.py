"""Token ids stored as wavelet matrices that are read without unpacking.

The token stream of the corpus is cut into shards of whole documents. A shard
keeps one bit-plane for each bit of the ids, from the highest on; after each
plane the ids are parted by that bit, zeros first, keeping their order. With
counts of ones at regular places, an id, the number of times that a token
occurs before a position and the place of its k-th occurrence each take one
look at every plane. Shards are rows of a compressed Parquet table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.alignment import byte_alphabet
from pitchlake.llm.common import text_slices
from pitchlake.session import run_root

#: Ids after which a shard ends with the document.
SHARD_IDS = 1 << 20
#: Bits between two stored counts of ones.
BLOCK = 512
#: Words that a Python worker remembers (about 200 bytes each) before it forgets all but the first quarter.
REMEMBERED = 1_000_000
#: First code point after the Latin letters that one code point each writes.
LATIN_END = "\u0250"
#: Marks that part from a letter or digit before them.
MARKS = ".,;:!?$%&*#"
#: How byte-level vocabularies spell each byte.
SPELLED = {byte: char for char, byte in byte_alphabet().items()}
SCHEMA = ("part int, shard int, n bigint, doc_ids binary, ends binary, "
          "planes array<binary>, ones array<binary>, zeros array<bigint>")


def _narrow(bits: int) -> type:
    """The smaller kind of number that holds ids of so many bits; planes are built and read faster with it."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of ids as bit-planes; ``zeros`` has the number of zeros in each."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes], zeros: list[int]):
        self.n, self.planes, self.zeros = n, [np.frombuffer(p, np.uint8) for p in planes], zeros
        self.ones = [np.frombuffer(o, np.uint32) for o in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(_narrow(bits))
        planes, ones, zeros = [], [], []
        for b in reversed(range(bits)):
            one = (ids >> b & 1).astype(bool)
            planes.append(packed := np.packbits(one))
            full = np.pad(packed, (0, -len(packed) % (BLOCK // 8))).reshape(-1, BLOCK // 8)
            ones.append(np.cumsum([0, *np.bitwise_count(full).sum(1)]).astype(np.uint32))
            low = ids[~one]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[one]])
        return cls(len(ids), [p.tobytes() for p in planes], [o.tobytes() for o in ones], zeros)

    def _rank(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        block, plane = i // BLOCK, self.planes[level]
        rest = plane[block * BLOCK // 8:i // 8]
        last = int(plane[i // 8]) >> (8 - i % 8) if i % 8 else 0
        return int(self.ones[level][block]) + int(np.bitwise_count(rest).sum()) + last.bit_count()

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            value = value << 1 | bit
            i = self.zeros[level] + self._rank(level, i) if bit else i - self._rank(level, i)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high, top = 0, end, len(self.planes) - 1
        if token >> len(self.planes):
            return 0, 0
        for level in range(top + 1):
            a, b = self._rank(level, low), self._rank(level, high)
            low, high = ((self.zeros[level] + a, self.zeros[level] + b) if token >> (top - level) & 1
                         else (low - a, high - b))
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``; IndexError if there are fewer."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            want = i - self.zeros[level] if bit else i
            a, b = 0, self.n  # the first position with more than ``want`` such bits up to it
            while a < b:
                m = (a + b) // 2
                r = self._rank(level, m + 1)
                a, b = (a, m) if (r if bit else m + 1 - r) > want else (m + 1, b)
            i = a
        return i

    def places(self, token: int) -> np.ndarray:
        """Positions of all occurrences of ``token``, in order."""
        low, high = self._range(token, self.n)
        at = np.arange(low, high)
        for level in reversed(range(len(self.planes) if high > low else 0)):
            one = np.unpackbits(self.planes[level], count=self.n).view(bool)
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(one)[at - self.zeros[level]] if bit else np.flatnonzero(~one)[at]
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = _narrow(len(self.planes))
        out = np.zeros(self.n, kind)
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[level], count=self.n).view(bool)
            out[self.zeros[level]:] |= kind(1 << (len(self.planes) - 1 - level))
            up = np.empty_like(out)
            up[~one], up[one] = out[:self.zeros[level]], out[self.zeros[level]:]
            out = up
        return out.astype(np.uint32)


class WordEncoder:
    """Encodes texts with a byte-pair tokenizer that never joins what white space parts.

    The library sees each distinct word once. Words of Latin letters need no
    clean-up or splitting but lower case, so its merges are applied to them at once.
    Other words of letters go to it many at a time, since each ends with a token
    that closes a word; marks after a letter or digit are a word of their own. Ids are kept as bytes (little-endian, 32 bits each).
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.merges = self.library.model
        self.known: dict[str, bytes] = {}
        self.closes = np.zeros(self.library.get_vocab_size(), bool)
        self.closes[[i for t, i in self.library.get_vocab().items() if t.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        tokenize = self.merges.tokenize
        marked, stems = [], set()
        for w in words:
            stem = w.rstrip(MARKS)
            if stem and len(stem) < len(w) and stem[-1].lower().isalnum() and stem[-1] < LATIN_END:
                mark = w[len(stem):]
                marked.append((w, stem, mark))
                stems.update((stem, mark))
            else:
                stems.add(w)
        stems.difference_update([w for w in stems if w in self.known])
        plain, others = [], []
        for w in stems:
            if not w.isalpha():
                others.append(w)
            elif w.isascii() or (max(w) < LATIN_END and w.lower().isalpha()):
                ids = [t.id for t in tokenize(w.lower().encode().decode("latin-1").translate(SPELLED))]
                self.known[w] = pack(f"<{len(ids)}I", *ids)
            else:
                plain.append(w)
        for low in range(0, len(plain), 256):
            part = plain[low:low + 256]
            ids = self._ids([" ".join(part)])[0]
            ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
            if len(ends) != len(part):
                others += part
                continue
            data = ids.tobytes()
            for w, start, end in zip(part, [0, *ends], ends):
                self.known[w] = data[4 * start:4 * end]
        for w, ids in zip(others, self._ids(others), strict=True):
            self.known[w] = ids.tobytes()
        for w, stem, mark in marked:
            self.known[w] = self.known[stem] + self.known[mark]

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end``, and their numbers."""
        split = [(t.lower() if t.isascii() and "<|" not in t else t).replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 4))  # frequent words are met first
        new = set().union(*split).difference(self.known)  # looks words up; `-` would walk all known ones
        if new:
            self._learn(new)
        last = np.array([end], "<u4").tobytes()
        ids = [b"".join([*map(self.known.__getitem__, words), last]) for words in split]
        return np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids], np.int64)


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, end: int = 1, path: str | None = None) -> str:
    """Encode all texts (null: empty) and store the ids in ascending doc_id order; returns the path."""
    path = path or run_root(docs.sparkSession, "tokens")

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        keys, held, sizes, number = [], [], [], 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes))
            m = WaveletMatrix.build(np.concatenate(held))
            row = [part, number, m.n, np.array(keys, np.int64).tobytes(), ends.tobytes(),
                   [p.tobytes() for p in m.planes], [o.tobytes() for o in m.ones], m.zeros]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(),
                 pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        for batch in text_slices(batches, 1 << 20):
            ids, n = encoder.encode([t or "" for t in batch.column(1).to_pylist()], end)
            keys += batch.column(0).to_pylist()
            held.append(ids)
            sizes.append(n)
            if sum(map(len, held)) >= SHARD_IDS:
                yield shard()
                keys, held, sizes, number = [], [], [], number + 1
        if keys:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SCHEMA).write.option("compression", "zstd").parquet(path))
    return path


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    """Each stored shard's row and its matrix."""
    for batch in batches:
        for r in range(batch.num_rows):
            row = batch.slice(r, 1).to_pylist()[0]
            yield row, WaveletMatrix(row["n"], row["planes"], row["ones"], row["zeros"])


def _shard_starts(stored: DataFrame) -> DataFrame:
    """Where each shard begins in the whole stream: part, shard, part_start and shard_start, to be added."""
    upto = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (stored.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each written file
             .select("part", upto(Window.orderBy("part")).alias("part_start")))
    return (stored.select("part", "shard", "n")
              .select("part", "shard", upto(Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
              .join(parts, "part"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start in the whole stream, n_tokens and ids_crc32."""
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            ids = matrix.ids().astype("<u4")
            ends = np.frombuffer(row["ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            keys = np.frombuffer(row["doc_ids"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), row["part"], np.int32)), pa.array(np.full(len(keys), row["shard"], np.int32)),
                 pa.array(keys), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64())],
                ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(SCHEMA).parquet(path)
    read = stored.mapInArrow(documents, "part int, shard int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(_shard_starts(stored), ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the stored corpus (token, n), from the planes alone."""
    wanted = sorted(set(tokens))

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for _, matrix in _matrices(batches):
            total += [matrix.count(t) for t in wanted]
        yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array(total)], ["token", "n"])

    stored = spark.read.schema(SCHEMA).parquet(path)
    return stored.mapInArrow(counts, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token`` in the stored corpus: doc_id and position in the whole stream."""
    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            at = matrix.places(token)
            doc = np.searchsorted(np.frombuffer(row["ends"], np.int64), at, side="right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), row["part"], np.int32)), pa.array(np.full(len(at), row["shard"], np.int32)),
                 pa.array(np.frombuffer(row["doc_ids"], np.int64)[doc]), pa.array(at, pa.int64())],
                ["part", "shard", "doc_id", "at"])

    stored = spark.read.schema(SCHEMA).parquet(path)
    found = stored.mapInArrow(places, "part int, shard int, doc_id bigint, at bigint")
    return found.join(_shard_starts(stored), ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("position"))
