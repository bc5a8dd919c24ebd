"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton reads a document word by word and knows at each word the
longest run up to there that also stands in a test item. Runs of at least
``WINDOW`` words are leaked; a shorter item leaks as a whole. The automaton is
built from at most ``block_bytes`` of test items at a time, so it fits every
task however large the benchmark is; a larger benchmark takes more passes.

Words are compared in lower case (A-Z) without punctuation. Null texts and
items have no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import free_name, map_texts, replace_text

WINDOW = 10
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def normal_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return text.encode().translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items.

    ``items`` are pairs of id and words. State 0 is the empty run; ``link``
    leads from a state to that of its longest suffix with other continuations.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        items = [(i, w) for i, w in items if w]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.leaks: dict[int, set[str]] = {}            # state of a full window -> items that hold it
        self.whole: dict[int, dict[int, set[str]]] = {}  # state -> length -> short items that end there
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.leaks.setdefault(self.window_state(state), set()).add(item)
            if len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self.least = [window] * len(self.link)           # shortest leaked run that can end in a state
        for s in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.least[s] = min([self.least[self.link[s]], *self.whole.get(s, ())])

    def _add(self, longest: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``state`` by ``word`` that ends exactly there, parted from longer runs."""
        old = self.next[state][word]
        if self.longest[old] == self.longest[state] + 1:
            return old
        new = self._add(self.longest[state] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.longest[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def read(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Leaked spans [start, end) in order without overlap, and the ids of their items."""
        follow, link, longest, least = self.next, self.link, self.longest, self.least
        root, state, length = follow[0], 0, 0
        spans: list[list[int]] = []
        ids: set[str] = set()
        for i, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                length = 1
                if not state:
                    continue
            else:
                to = follow[state].get(word)
                while to is None and state:
                    state = link[state]
                    length = longest[state]
                    to = follow[state].get(word)
                if to is None:
                    continue
                state, length = to, length + 1
            if length >= least[state]:
                self._leaked(state, length, i + 1, spans, ids)
        return spans, ids

    def _leaked(self, state: int, length: int, end: int, spans: list[list[int]], ids: set[str]) -> None:
        reach = 0
        if length >= self.window:
            reach = length
            ids |= self.leaks[self.window_state(state)]
        while state > 0:
            for n, items in self.whole.get(state, {}).items():
                if n <= length:
                    ids |= items
                    reach = max(reach, n)
            state = self.link[state]
        start = end - reach
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append([start, end])


def _union(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def cut_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode()
    at = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done:at[start][0]])
        done = at[end - 1][1]
    return b"".join([*kept, data[done:]]).decode()


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str, block_bytes: int = 16 << 20,
               cut: str | None = None) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, spans (word positions, end exclusive) and items (ids).

    ``benchmark`` has item_id and text; an item without id has the id "". If
    ``cut`` is given, that column has the texts without their leaked spans,
    null where there are none. The pass that finds the last spans makes it, so
    that no task needs a second Python process for it.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    parts: list[str] = []
    for b in range(blocks):
        own = [(r["id"], r["text"]) for r in items.where(
            F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).toLocalIterator() if r["text"]]
        held = docs.sparkSession.sparkContext.broadcast(own)
        made = [free_name(docs, f"leaks_{b}"), *([cut] if cut and b == blocks - 1 else [])]

        def start(held=held, cuts=len(made) > 1):
            automaton = ItemAutomaton((i, normal_words(t)) for i, t in held.value)

            def work(texts: list[str], earlier: list[dict] | None = None) -> tuple[list, ...]:
                found = []
                for i, text in enumerate(texts):
                    words = normal_words(text)
                    spans, ids = automaton.read(words)
                    if earlier:
                        spans = _union(spans + earlier[i]["spans"])
                        ids.update(earlier[i]["items"])
                    found.append({"n_words": len(words), "spans": spans, "items": sorted(ids)})
                if not cuts:
                    return (found,)
                return found, [cut_words(t, f["spans"]) if f["spans"] else None for t, f in zip(texts, found, strict=True)]

            return work

        kinds = ("struct<n_words:bigint,spans:array<array<int>>,items:array<string>>", "string")
        docs = map_texts(docs, ", ".join(f"`{c}` {k}" for c, k in zip(made, kinds)), start, *parts).drop(*parts)
        parts = made[:1]
    return docs.withColumnRenamed(parts[0], column)


def report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, leaked words, the items they come from and a verdict."""
    found = find_leaks(docs.select("doc_id", "text"), benchmark, "leaks")
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, most_share: float = 0.8) -> DataFrame:
    """The documents with leaked spans cut out of their texts.

    A document that is leaked for more than ``most_share`` of its words goes
    as a whole. Others keep their columns; clean texts stay as they are.
    """
    leaks, new = free_name(docs, "leaks"), free_name(docs, "clean_text")
    found = find_leaks(docs, benchmark, leaks, cut=new)
    hit = F.aggregate(F.col(leaks)["spans"], F.lit(0), lambda n, s: n + s[1] - s[0])
    return replace_text(
        found.where(hit <= most_share * F.col(leaks)["n_words"])
        .withColumn(new, F.coalesce(new, "text")).drop(leaks), new)
