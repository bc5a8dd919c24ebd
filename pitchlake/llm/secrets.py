"""Secret scan: known shapes of credentials, and strings that tokenize badly.

A tokenizer's vocabulary is made of pieces that occur often, so ordinary
words take few tokens for their length and random strings many. A string that
mixes letters with digits or cases and has few characters per token is taken
for a secret, unless it is a digest or an identifier. Null texts are empty.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Callable

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import free_name, map_texts, replace_text

#: Spans are of these kinds; where two start together, they stand in this order.
KINDS = ("assign", "access", "hex", "random")
#: Split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Hex digests by length (MD5, SHA-1, SHA-2) and UUIDs.
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                     r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.IGNORECASE)
#: Words or numbers joined by separators, or words joined by capitals, as in names and paths. Each
#: string splits in one way only, so the test takes time in proportion to its length.
_IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[/_=+-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[/_=+-]*"
                         r"|(?=[A-Za-z])(?:[a-z]{2,})?(?:[A-Z][a-z]{2,})*[0-9]{0,4}")


def load_ranks(path: str) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the known shapes, each kind leftmost without overlap."""
    spans = [(m.start(), 0, m.end()) for m in (_ASSIGN.finditer(text) if "=" in text or ":" in text else ())
             if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in (_ACCESS.finditer(text) if "AKIA" in text else ())]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _rest(start: int, end: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The parts of ``start`` to ``end`` that no known span covers."""
    parts = []
    for a, _, b in known[:bisect_right(known, (end,))]:
        if b > start:
            parts.append((start, a))
            start = b
    return [(a, b) for a, b in (*parts, (start, end)) if a < b]


def random_spans(text: str, known: list[tuple[int, int, int]], count: Callable[[str], int],
                 most: float) -> list[tuple[int, int, int]]:
    """Strings with at most ``most`` characters per token, outside the known spans."""
    found = []
    for m in _LONG.finditer(text):
        s = m[0]
        if s.isalpha() and (s[1:].islower() or s.isupper()):
            continue
        for start, end in _rest(m.start(), m.end(), known) if known else (m.span(),):
            s = text[start:end]
            # What joins a part to the known span before it belongs to no digest or identifier.
            name = s if (start, end) == m.span() else s.strip("/_=+-")
            if len(s) < 16 or _DIGEST.fullmatch(name) or _IDENTIFIER.fullmatch(name):
                continue
            if len(s) <= most * count(s):
                found.append((start, 3, end))
    return found


def scanner(ranks: str, most: float) -> Callable[[str], list[dict]]:
    """A function that finds all spans of a text: start and end in code points, and kind."""
    encoding = load_ranks(ranks)
    count = lambda s: len(encoding.encode_ordinary(s))

    def scan(text: str) -> list[dict]:
        known = known_spans(text)
        return [{"start": a, "end": b, "kind": KINDS[k]}
                for a, k, b in sorted(known + random_spans(text, known, count, most))]

    return scan


def find_secrets(docs: DataFrame, ranks: str, column: str, most: float = 2.1) -> DataFrame:
    """``docs`` with an array ``column`` of spans: start and end in code points, and kind.

    ``ranks`` is the path of a rank file that every executor reaches.
    """
    def start() -> Callable[[list[str]], tuple[list]]:
        scan = scanner(ranks, most)
        return lambda texts: ([scan(t) for t in texts],)

    return map_texts(docs, f"`{column}` array<struct<start:int,end:int,kind:string>>", start)


def report(docs: DataFrame, ranks: str) -> DataFrame:
    """One row per document: counts by kind, a digest of the known shapes and all spans as text."""
    spans = find_secrets(docs.select("doc_id", "text"), ranks, "spans").drop("text")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    known = F.filter("spans", lambda x: x["kind"] != "random")
    n = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", n("assign"), n("access"), n("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        n("random"))


def mask(text: str, spans: list, mark: str = "[secret]") -> str:
    """``text`` with each run of touching spans replaced by ``mark``."""
    out, done = [], 0
    for s in spans:
        if s["start"] >= done:
            out += [text[done:s["start"]], mark]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, ranks: str, most: float = 2.1) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    def start() -> Callable[[list[str]], tuple[list]]:
        scan = scanner(ranks, most)
        return lambda texts: ([mask(t, scan(t)) for t in texts],)

    new = free_name(docs, "masked_text")
    masked = map_texts(docs, f"`{new}` string", start)
    return replace_text(masked.withColumn(new, F.when(F.col("text").isNotNull(), F.col(new))), new)
