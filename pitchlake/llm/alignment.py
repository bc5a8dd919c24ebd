"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the
same byte, the text splits into groups of tokens that cover the same bytes.
The common ends are the keys that two dictionaries from end to index share.
Both tokenizers also part wherever white space follows a word, so each
distinct stretch between such places is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pitchlake.llm.common import stage, text_slices

BLANK = "▁"
#: White space by the definition of Unicode, as the first tokenizer's split pattern has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that a task remembers (about 250 bytes each) before its memory starts anew.
REMEMBERED = 400_000
#: Bytes of rows that a task works on at once; what it makes of them takes many times as much.
SLICE = 1 << 18
#: Columns that an alignment adds.
ALIGNED = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Ragged:
    """Many short integer lists, appended one by one and looked up many at a time."""

    def __init__(self) -> None:
        self.values, self.ends = array("i"), array("q", [0])

    def append(self, row: list[int]) -> None:
        self.values.extend(row)
        self.ends.append(len(self.values))

    def take(self, rows: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
        """The chosen rows' values, joined into one list between each two of ``cuts``."""
        ends = np.asarray(self.ends)
        starts, sizes = ends[rows], ends[rows + 1] - ends[rows]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(upto[-1]) + np.repeat(starts - upto[:-1], sizes)
        return pa.ListArray.from_arrays(pa.array(upto[cuts].astype(np.int32)), pa.array(np.asarray(self.values)[at]))


class Aligner:
    """Token ids and group sizes of texts under a byte-level and a SentencePiece vocabulary."""

    def __init__(self, first: str, second: str):
        self.a, self.b = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        code = byte_alphabet()
        self.a_bytes = [bytes(code[c] for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        # White space that pieces join to what stands before it does not part a text.
        glued = {c for i, p in enumerate(pieces) if len(p) > 1 and not self.b.is_byte(i)
                 for c in re.findall(f"[{SPACE}]", p)}
        go_on = f"(?:[{''.join(map(re.escape, glued))}][{SPACE}]*[^{SPACE}]*)*" if glued else ""
        self.stretches = re.compile(f"[{SPACE}]*[^{SPACE}]+{go_on}|[{SPACE}]+").findall
        self.lead = len(self.b.encode("x"))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = [Ragged() for _ in range(4)]
        self.equal = array("b")  # whether both tokenizers keep the stretch's bytes

    def learn(self, new: list[str]) -> None:
        plain = [s[0] == " " and len(s) > 1 for s in new]  # the library puts a blank first by itself
        second = self.b.encode([s[1:] if p else "x" + s for s, p in zip(new, plain, strict=True)], num_threads=1)
        first = self.a.encode_batch_fast(new, add_special_tokens=False)
        for s, p, a, b in zip(new, plain, first, second, strict=True):
            self.known[s] = len(self.known)
            row = self.align(s.encode(), a.ids, b if p else b[self.lead:])
            self.equal.append(row is not None)
            for column, values in zip(self.rows, row or ([],) * 4, strict=True):
                column.append(values)

    def align(self, data: bytes, a: list[int], b: list[int]) -> tuple[list[int], ...] | None:
        """Both id lists and the number of each one's tokens in every group; None if bytes got lost."""
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == data:
            return None
        a_end = {end: k for k, end in enumerate(accumulate(map(len, a_parts)), 1)}
        b_end = {end: k for k, end in enumerate(accumulate(map(len, b_parts)), 1)}
        common = sorted(a_end.keys() & b_end.keys())
        a_cuts, b_cuts = [a_end[e] for e in common], [b_end[e] for e in common]
        return (a, b, [y - x for x, y in zip([0, *a_cuts], a_cuts)], [y - x for x, y in zip([0, *b_cuts], b_cuts)])

    def __call__(self, texts: list[str]) -> list[pa.ListArray]:
        if len(self.known) > REMEMBERED:
            self.forget()
        parts = [self.stretches(" " + t) if t else [] for t in texts]
        new = list(dict.fromkeys(s for part in parts for s in part if s not in self.known))
        if new:
            self.learn(new)
        rows = np.fromiter((self.known[s] for part in parts for s in part), np.int64)
        sizes = np.array([len(part) for part in parts], np.int64)
        # A text of which either tokenizer changes a byte has no tokens.
        text = np.repeat(np.arange(len(texts)), sizes)
        lost = np.bincount(text[np.asarray(self.equal)[rows] == 0], minlength=len(texts)) > 0
        rows, sizes = rows[~lost[text]], np.where(lost, 0, sizes)
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        return [column.take(rows, cuts) for column in self.rows]


def align_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``docs`` with both tokenizers' ids and how many tokens of each make up every group.

    ``first`` is the path of a byte-level tokenizer's JSON file, ``second``
    that of a SentencePiece model, both within reach of every executor. A
    blank is put before each text, as the second does by itself. Texts that
    are null or empty, or that either tokenizer does not keep byte by byte,
    have no tokens. Columns named a_ids, b_ids, a_sizes and b_sizes are
    replaced.
    """
    added = StructType.fromDDL(ALIGNED)
    docs = docs.drop(*added.names)
    return docs.mapInArrow(_align(first, second), StructType([*docs.schema, *added]))


def _align(first: str, second: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the aligned columns to record batches with a column text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        align = Aligner(first, second)
        for part in text_slices(batches, SLICE):
            made = align([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *made], [*part.schema.names, "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return run


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row starts and the last ends among them."""
    ends = np.asarray(column.offsets)
    return np.asarray(column.flatten()), ends - ends[0]


class _Names(dict):
    """Decimal numbers with a separator behind, each made once."""

    def __init__(self, separator: str):
        super().__init__()
        self.separator, self.made = separator, np.empty(0, object)

    def of(self, ids: np.ndarray) -> np.ndarray:
        if len(ids) and ids.max() >= len(self.made):
            self.made = np.array([f"{i}{self.separator}" for i in range(2 * int(ids.max()) + 1)], object)
        return self.made[ids] if len(ids) else np.empty(0, object)


def digest_groups(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document the numbers of tokens and groups, the groups' digest and the links.

    A link joins the two tokens that end a group: a_id << 32 | b_id. The digest
    is that of ``a1,a2|b1;a3|b2,b3``, or empty without tokens. Texts are
    aligned in the same process, so their ids never leave it.
    """
    align = _align(first, second)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comma, bar, semicolon = map(_Names, ",|;")
        for batch in align(batches):
            for part in text_slices([batch], 4 << 20):
                (a, a_row), (b, b_row), (a_size, row), (b_size, _) = (
                    _flat(part.column(c)) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
                a_end, b_end = np.cumsum(a_size, dtype=np.int64), np.cumsum(b_size, dtype=np.int64)
                text = np.empty(len(a) + len(b), object)
                # In the digest each group's first tokens precede its second ones.
                a_at = np.arange(len(a)) + np.repeat(b_end - b_size, a_size)
                b_at = np.arange(len(b)) + np.repeat(a_end, b_size)
                text[a_at], text[b_at] = comma.of(a), comma.of(b)
                text[a_at[a_end - 1]], text[b_at[b_end - 1]] = bar.of(a[a_end - 1]), semicolon.of(b[b_end - 1])
                upto = a_row + b_row
                digests = [hashlib.sha256("".join(text[x:y].tolist())[:-1].encode()).hexdigest() if x < y else ""
                           for x, y in zip(upto[:-1].tolist(), upto[1:].tolist())]
                links = a[a_end - 1].astype(np.int64) << 32 | b[b_end - 1]
                count = lambda ends: pa.array(np.diff(ends).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), count(a_row), count(b_row), count(row), pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(pa.array(row.astype(np.int32)), pa.array(links))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>")


def _weigh(shared: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts numbers in place of the links in record batches, given all pairs in order, their counts and the best."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for part in text_slices(batches, 4 * SLICE):
            links, row = _flat(part.column("links"))
            at = np.searchsorted(pair, links)
            total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[row]))
            rest = [part.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays(
                [*rest[:4], pa.array(np.diff(row).astype(np.int64)), total(best[at]), total(n[at]), rest[4]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return run


def weigh_links(digested: DataFrame) -> DataFrame:
    """The documents with n_links, n_best and count_sum in place of their links.

    A link counts as often as the whole corpus holds its pair of ids; it is
    among the best if no other pair of its second id counts more. The bytes of
    one token of a pair end those of the other, so there are fewer pairs than
    the two vocabularies have bytes, however large the corpus is.
    """
    pairs = digested.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toArrow()
    pair, n = np.asarray(pairs["pair"]), np.asarray(pairs["n"])
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    second = pair & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, n)
    shared = digested.sparkSession.sparkContext.broadcast((pair, n, n == most[second]))

    return digested.mapInArrow(_weigh(shared), "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                               "n_best bigint, count_sum bigint, groups_sha256 string")


def report(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document: tokens, groups and links, how common the links are, and the groups' digest."""
    return weigh_links(stage(digest_groups(docs, first, second), "alignment"))
