"""Text expressions for press cleaning, topic filtering and word counting.

Whitespace here is exactly space, tab, line feed, vertical tab, form feed and
carriage return, which is Java's ``\\s``; no-break spaces and other Unicode
spaces are ordinary characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
NOT_ASCII_LETTER_OR_SPACE = r"[^a-zA-Z \t\n\x0B\f\r]"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(c, F.lit(" "))


def collapse_whitespace(c: Column) -> Column:
    """Each whitespace run becomes one space, then outer spaces go."""
    return trim_spaces(F.regexp_replace(c, WHITESPACE_RUN, " "))


def literal_alternation(needles: Iterable[str]) -> str:
    """A regex matching any of the literal strings (each quoted, no metacharacters)."""
    return "|".join("\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E"
                    for t in dict.fromkeys(needles))


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """True when ``c`` contains at least one of the literal substrings.

    One regular expression scans ``c`` once: an OR of ``contains`` tests
    would evaluate ``c`` again for every needle, since Spark does not share
    a repeated subexpression inside a filter.
    """
    terms = list(dict.fromkeys(needles))
    if not terms:
        return F.lit(False)
    return c.rlike(literal_alternation(terms))


def _plain(keyword: str) -> bool:
    """Words separated by single spaces, nothing else that cleaning would change."""
    return keyword == keyword.strip(" ") and "  " not in keyword and not any(
        ch in keyword for ch in "\t\n\x0b\x0c\r")


def contains_any_collapsed(raw: Column, keywords: Iterable[str]) -> Column:
    """Whether ``collapse_whitespace(raw)`` contains one of ``keywords``, tested on ``raw``.

    A keyword of words joined by single spaces occurs in the collapsed text
    exactly when the raw text holds the same words joined by any whitespace
    run, so the raw text is searched once with each space widened to a
    whitespace-run class, and text that matches nothing never pays for the
    collapsing regex. Keywords with other spacing are tested on the
    collapsed text.
    """
    terms = list(dict.fromkeys(keywords))
    plain = [k for k in terms if _plain(k)]
    other = [k for k in terms if not _plain(k)]
    cond = None
    if plain:
        pattern = "|".join(WHITESPACE_RUN.join(literal_alternation([part]) for part in
                                               k.split(" ")) for k in plain)
        cond = raw.rlike(pattern)
    if other:
        rest = contains_any(collapse_whitespace(raw), other)
        cond = rest if cond is None else cond | rest
    return F.lit(False) if cond is None else cond


def word_tokens(c: Column) -> Column:
    """Array of press words: lower-case, keep ASCII letters and whitespace, split.

    'well-played' becomes 'wellplayed', 'atlético' 'atltico', '2-1' nothing.
    Empty strings may remain in the array; callers filter them with the
    length test.
    """
    letters = F.regexp_replace(F.lower(c), NOT_ASCII_LETTER_OR_SPACE, "")
    return F.split(letters, WHITESPACE_RUN)


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode.

    Every code point in Latin-1 Supplement, Latin Extended-A/B and Latin
    Extended Additional whose canonical decomposition is one ASCII letter
    followed by combining marks maps to that letter.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base = decomposed[0]
            rest = decomposed[1:]
            if (len(decomposed) > 1 and base.isascii() and base.isalpha()
                    and all(unicodedata.combining(m) for m in rest)):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ACCENT_BASES = _accent_table()
# The block of combining diacritical marks, which a text may hold after a base letter.
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def fold_case_accents(c: Column) -> Column:
    """Reduce each accented Latin letter to its base letter, then lower-case.

    Accents go first, because lower-casing a capital dotted I would leave its
    dot as a mark of its own. Marks typed after a letter are deleted.
    """
    return F.lower(F.translate(c, ACCENTED + COMBINING_MARKS, ACCENT_BASES))


def whole_word_pattern(needle: Column) -> Column:
    """Regex matching ``needle`` literally, not next to a letter or digit.

    The literal comes first, so the regex engine searches for it directly;
    a lookbehind spanning the match then checks the character before it.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(needle, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                      F.lit(r"\E"))
    return F.concat(quoted, F.lit(r"(?<![\p{L}\p{Nd}]"), quoted, F.lit(r")(?![\p{L}\p{Nd}])"))
