"""Token alignment against whole-text encoding, end by end; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitchlake.llm import alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


@pytest.fixture(scope="module")
def library(files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    return a, b


def odd_texts() -> list[str | None]:
    r = random.Random(4)
    signs = ["word", "Été", "the", " ", "  ", "\n", "\t", "\r\n", "\r", ";", "{", "'s", "x9", "漢字", "😀", "\xa0", "　", "\x1c",
             "\x00", "<|endoftext|>", "</s>", "<0x41>", "1234567", "!!", "-", "ing", "\x85", " ", "ـ"]
    return [None, "", " ", "  ", "\n", "a", "a ", " a", "▁", "a▁b", "a\n  b", "a" * 3000, "é ﬁ",
            *("".join(r.choices(signs, k=r.randint(1, 12))) for _ in range(600)), " ".join(r.choices(signs, k=8000))]


def plain(library, text: str | None):
    """Groups of a text as (first ids, second ids), found without any memory; None if bytes get lost."""
    a, b = library
    if not text:
        return []
    code = alignment.byte_alphabet()
    first = [(i, bytes(code[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]
    whole = (" " + text).encode()
    if b"".join(t for _, t in first) != whole or b"".join(t for _, t in second) != whole:
        return []
    groups, x, y, i, j = [], 0, 0, 0, 0
    while i < len(first):
        one, two = [first[i][0]], [second[j][0]]
        x, y = x + len(first[i][1]), y + len(second[j][1])
        while x != y:
            if x < y:
                i += 1
                one.append(first[i][0])
                x += len(first[i][1])
            else:
                j += 1
                two.append(second[j][0])
                y += len(second[j][1])
        groups.append((one, two))
        i, j = i + 1, j + 1
    return groups


def test_report_equals_whole_texts(spark, files, library):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, links string")
    got = {r.doc_id: r for r in alignment.report(rows.repartition(3), *files).collect()}
    groups = {i: plain(library, t) for i, t in enumerate(texts)}
    assert sum(map(bool, groups.values())) > 400
    n = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    most = Counter()
    for (_, b), k in n.items():
        most[b] = max(most[b], k)
    for i, g in groups.items():
        r, links = got[i], [(a[-1], b[-1]) for a, b in g]
        name = lambda ids: ",".join(map(str, ids))
        digest = hashlib.sha256(";".join(f"{name(a)}|{name(b)}" for a, b in g).encode()).hexdigest() if g else ""
        assert r.groups_sha256 == digest, repr(texts[i][:80])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
            sum(n[x] == most[x[1]] for x in links), sum(n[x] for x in links))


def test_memory_may_start_anew(files, monkeypatch):
    align = alignment.Aligner(*files)
    once = align(["one two", "", "three one"])
    monkeypatch.setattr(alignment, "REMEMBERED", 1)
    assert [c.to_pylist() for c in align(["one two", "", "three one"])] == [c.to_pylist() for c in once]


def test_no_documents(spark, files):
    assert alignment.report(spark.createDataFrame([], "doc_id bigint, text string"), *files).count() == 0


def test_aligned_columns(spark, files):
    rows = spark.createDataFrame([(1, "Hello tokenizers", "old"), (2, None, "old")], "doc_id int, text string, a_ids string")
    got = {r.doc_id: r for r in alignment.align_texts(rows, *files).collect()}
    assert got[2].a_ids == got[2].b_sizes == [] and len(got[1].a_sizes) == len(got[1].b_sizes)
    assert (sum(got[1].a_sizes), sum(got[1].b_sizes)) == (len(got[1].a_ids), len(got[1].b_ids))


def test_weighing_takes_less_memory_than_its_rows():
    docs, links = 4000, 1000
    ends = np.arange(docs + 1, dtype=np.int32) * links
    count = pa.array(np.full(docs, links))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(docs)), count, count, count, pa.array([""] * docs),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.arange(docs * links) % 7))],
        ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
    pairs = SimpleNamespace(value=(np.arange(7), np.arange(7) + 1, np.arange(7) == 6))
    tracemalloc.start()
    sums = [n for part in alignment._weigh(pairs)([batch]) for n in part.column("count_sum").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums == (np.arange(docs * links) % 7 + 1).reshape(docs, links).sum(1).tolist()
    assert peak < batch.nbytes / 2
