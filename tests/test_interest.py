"""Bursts of press interest against all possible periods, on made-up counts and articles."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from pitchlake.operators import interest
from pitchlake.plans.inputs import names_frame


def best_sum(counts, totals):
    """The greatest sum of scores over all sets of periods that neither overlap nor adjoin."""
    share, n = sum(counts) / sum(totals), len(totals)
    score = lambda a, b: (sum(counts[a:b]) * math.log(4) - sum(totals[a:b]) * math.log(1 + 3 * share) - math.log(n))
    best = [0.0] * (n + 2)
    for start in reversed(range(n)):
        best[start] = max([best[start + 1], *(score(start, end) + best[min(end + 1, n)] for end in range(start + 1, n + 1))])
    return best[0]


def test_bursts_have_the_greatest_sum():
    r = random.Random(2)
    several = 0
    for _ in range(300):
        totals = [r.randrange(1, 12) for _ in range(r.randrange(1, 14))]
        counts = [r.choice([0, 0, 0, r.randrange(t + 1), t]) for t in totals]
        if not any(counts):
            continue
        before = [sum(totals[:i]) for i in range(len(totals) + 1)]
        days = [i for i, c in enumerate(counts) if c]
        found = interest.word_bursts(days, [counts[d] for d in days], sum(counts) / sum(totals), before)
        assert sum(f[3] for f in found) == pytest.approx(best_sum(counts, totals), abs=1e-9)
        assert all(f[2] == sum(counts[f[0]:f[1] + 1]) for f in found)
        assert all(b[0] > a[1] + 1 for a, b in zip(found, found[1:]))
        several += len(found) > 1
    assert several


def test_a_planted_burst_is_found_and_quiet_words_are_not(spark):
    rows = []
    for day in range(40):
        for i in range(10):
            text = "football match" + (" salazar salazar" if 20 <= day < 23 or (day, i) == (3, 1) else "") + (" coach" if i < 2 else "")
            rows.append((text, f"{dt.date(2024, 1, 1) + dt.timedelta(day)} 10:00:00"))
    rows += [("salazar", None), ("salazar", "soon"), (None, "2024-01-01 10:00:00")]
    news = spark.createDataFrame(rows, "content string, publish_time string")
    (got,) = interest.press_bursts(*interest.words_by_day(news, names_frame(spark, ["said"], "word"))).collect()
    score = 30 * math.log(4) - 30 * math.log(1 + 3 * 31 / 400) - math.log(40)
    assert tuple(got)[:4] == ("salazar", dt.date(2024, 1, 21), dt.date(2024, 1, 23), 30)
    assert got["score"] == pytest.approx(score)
    assert interest.press_bursts(*interest.words_by_day(news.limit(0), names_frame(spark, ["said"], "word"))).isEmpty()
