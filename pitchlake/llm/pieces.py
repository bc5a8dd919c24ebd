"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is segmented by an agenda of adjacent symbol pairs: the pair whose
union has the best score merges first, of equal scores the leftmost. Where no
piece of the vocabulary reaches across a character, the text splits there, so
each distinct stretch is segmented once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import map_texts

BLANK = "▁"
#: Stretches that a task remembers (about 260 bytes each) before its memory starts anew.
REMEMBERED = 250_000


class PieceEncoder(dict):
    """Maps a stretch of normalized text to its piece ids; unknown stretches are segmented.

    The vocabulary must keep white space (identity normalization, a blank put
    before each text), which ``check`` tests against the library.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_control(i) or model.is_unknown(i)
                                         or model.is_unused(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.cost = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        merged = [p for p in self.ids if len(p) > 1]
        self.apart = not any(BLANK in p.lstrip(BLANK) or "\n" in p for p in merged)
        self.stretch = re.compile(f"{BLANK}*[^{BLANK}\n]+|\n|{BLANK}+")

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        ids = self[stretch] = tuple(self.segment(stretch))
        return ids

    def segment(self, stretch: str) -> list[int]:
        """Piece ids of a stretch; a character outside the vocabulary gives its bytes."""
        symbols, cost = list(stretch), self.cost
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(cost[p], i, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in cost]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(piece):
                continue  # one of the two has merged with another since
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + symbols[k]) in cost:
                    heappush(agenda, (cost[p], i, p))
            h = before[i]
            if h >= 0 and (p := symbols[h] + piece) in cost:
                heappush(agenda, (cost[p], h, p))
        ids: list[int] = []
        for s in symbols:
            if s in self.ids:
                ids.append(self.ids[s])
            elif s:
                ids += [self.bytes[b] for b in s.encode()]
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, as the library gives them."""
        if not text:
            return []
        text = BLANK + text.replace(" ", BLANK)
        if not self.apart:
            return self.segment(text)
        return list(chain.from_iterable(map(self.__getitem__, self.stretch.findall(text))))

    def check(self, text: str, ids: list[int]) -> None:
        """Raise if the library segments ``text`` otherwise."""
        if self.model.encode(text) != ids:
            raise ValueError("the vocabulary is not of the merge type with identity normalization")


def encode_texts(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (with an end id) and, if asked for, ``decoded``.

    ``model`` is the path of a model file that every executor reaches. A null
    text counts as empty. One text of each Arrow batch is compared with the
    library's segmentation.
    """
    def start() -> Callable[[list[str]], tuple[list, ...]]:
        encoder = PieceEncoder(sentencepiece.SentencePieceProcessor(model_file=model))
        end = encoder.model.eos_id()

        def work(texts: list[str]) -> tuple[list, ...]:
            if len(encoder) > REMEMBERED:
                encoder.clear()
            ids = [encoder.encode(t) for t in texts]
            if texts:
                encoder.check(texts[0], ids[0])
            for each in ids:
                each.append(end)
            return (ids, [encoder.model.decode(i) for i in ids]) if decode else (ids,)

        return work

    return map_texts(docs, "ids array<int>" + ", decoded string" * decode, start)


def report(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: number of ids and digests of the ids and of the decoded text."""
    made = encode_texts(docs.select("doc_id", "text"), model, decode=True)
    return made.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
