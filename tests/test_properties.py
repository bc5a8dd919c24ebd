"""Properties against plain-Python versions; each property runs its examples in one Spark job."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlake.functions.aggregates import rounded_mean
from pitchlake.functions.text import collapse_whitespace, contains_any, word_tokens
from pitchlake.operators import press, upsert
from pitchlake.plans import jobs
from pitchlake.plans.inputs import SourceFolder

SETTINGS = settings(max_examples=25, deadline=None)


def _half_up(x: Fraction) -> float:
    q = Decimal(x.numerator) / Decimal(x.denominator)
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 12), min_size=1, max_size=30), min_size=1, max_size=8))
def test_integer_means_round_half_up(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    got = dict(spark.createDataFrame(rows, "g int, v int").groupBy("g")
               .agg(rounded_mean("v", 0)).collect())
    assert got == {g: _half_up(Fraction(sum(v), len(v))) for g, v in enumerate(groups)}


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 14_000_000), min_size=1, max_size=30),
                min_size=1, max_size=8))
def test_six_decimal_means_round_half_up(spark, groups):
    # durations with six decimals, given as micro-units
    rows = [(g, v / 1_000_000) for g, vals in enumerate(groups) for v in vals]
    got = dict(spark.createDataFrame(rows, "g int, v double").groupBy("g")
               .agg(rounded_mean("v")).collect())
    assert got == {g: _half_up(Fraction(sum(v), len(v) * 1_000_000)) for g, v in enumerate(groups)}


TEXT = st.text(alphabet=st.sampled_from(list("ab cD-é’\t\n\r\x0b\x0c .,2Z")), max_size=40)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_text_cleaning_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    needles = ["ab", "d-", " c", "é"]
    got = df.select("i", collapse_whitespace(F.col("t")).alias("c"),
                    word_tokens(F.col("t")).alias("w"),
                    contains_any(F.lower(F.col("t")), needles).alias("k")).collect()
    ws = re.compile(r"[ \t\n\x0b\x0c\r]+")
    for r in got:
        t = texts[r["i"]]
        assert r["c"] == ws.sub(" ", t).strip(" ")
        letters = re.sub(r"[^a-zA-Z \t\n\x0b\x0c\r]", "", t.lower())
        assert [w for w in r["w"] if w] == [w for w in ws.split(letters) if w]
        assert r["k"] == any(n in t.lower() for n in needles)


FEED = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.integers(0, 3)),
                min_size=1, max_size=25)


@SETTINGS
@given(FEED, st.integers(1, 4), st.randoms(use_true_random=False))
def test_feed_merge_ignores_order_and_batches(spark, deliveries, batches, rnd):
    # made-up deliveries: (match_id, version stamp, home score)
    def frame(rows):
        return spark.createDataFrame(
            [(m, "2023-01-01", "15:00", 1, h, 0, ("A",), ("B",), ("C",), ("S",), None, "ok",
              f"2023-01-0{v}T00:00:00") for m, v, h in rows],
            "match_id long, match_date string, kick_off string, match_week long, "
            "home_score long, away_score long, home_team struct<home_team_name:string>, "
            "away_team struct<away_team_name:string>, "
            "competition struct<competition_name:string>, season struct<season_name:string>, "
            "stadium struct<name:string>, match_status string, last_updated string")
    # one version per (match, stamp): equal stamps are verbatim copies
    first = {}
    for m, v, h in deliveries:
        first.setdefault((m, v), h)
    rows = [(m, v, first[(m, v)]) for m, v, _ in deliveries]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    current = None
    for b in range(batches):
        part = shuffled[b::batches]
        if part:
            current = upsert.merge_deliveries(current, frame(part))
    got = {r["match_id"]: (r["last_updated"], r["home_score"]) for r in current.collect()}
    best = {}
    for m, v, h in rows:
        if m not in best or v > best[m][0]:
            best[m] = (v, h)
    assert got == {m: (f"2023-01-0{v}T00:00:00", h) for m, (v, h) in best.items()}


def test_approximate_words_within_bounds(spark, sf001):
    exact = jobs.word_frequencies_job(spark, sf001).collect()
    distinct = jobs.distinct_words_approx_job(spark, sf001).first()["distinct_words"]
    assert abs(distinct - len(exact)) <= 0.05 * len(exact)
    freq = {r["word"]: r["frequency"] for r in exact}
    twentieth = exact[19]["frequency"]
    top = jobs.top_words_approx_job(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    reported = {r["word"] for r in top}
    for r in top:
        assert abs(r["frequency"] - freq[r["word"]]) <= 0.01 * freq[r["word"]]
        assert freq[r["word"]] >= 0.99 * twentieth
    assert {w for w, f in freq.items() if f > 1.01 * twentieth} <= reported


def test_stop_words_table_from_list(spark, sf001):
    from pitchlake.plans.inputs import names_frame
    src = SourceFolder(spark, sf001)
    stops = names_frame(spark, [r["word"] for r in src.table("stop_words").collect()], "word")
    topic = press.news_articles(jobs.Job(spark, sf001, "props").topic())
    a = {tuple(r) for r in press.word_frequencies(topic, stops).collect()}
    b = {tuple(r) for r in press.word_frequencies(topic, src.table("stop_words")).collect()}
    assert a == b


SHORT = st.text(alphabet=st.sampled_from(list("abcé ")), max_size=6)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("abcé ")),
                                             max_size=12)), min_size=1, max_size=12),
       st.lists(SHORT, min_size=1, max_size=8, unique=True))
def test_substring_links_match_brute_force(spark, texts, needles):
    from collections import Counter

    from pitchlake.operators.press import _contains_pairs
    hay = spark.createDataFrame([(t,) for t in texts], "t string")
    ndl = spark.createDataFrame([(n,) for n in needles], "n string")
    expected = Counter((t, n) for t in texts for n in needles if t is not None and n in t)
    assert Counter(tuple(r) for r in _contains_pairs(hay, "t", ndl, "n").collect()) == expected


KEYWORD = st.text(alphabet=st.sampled_from(list("ab \t")), min_size=0, max_size=5)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAb \t\n\r\x0b.")), max_size=25),
                min_size=1, max_size=15),
       st.lists(KEYWORD, min_size=1, max_size=4))
def test_topic_test_on_raw_text_equals_test_on_cleaned_text(spark, texts, keywords):
    from pitchlake.functions.text import contains_any_collapsed
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", contains_any_collapsed(F.lower("t"), keywords).alias("k")).collect()
    ws = re.compile(r"[ \t\n\x0b\x0c\r]+")
    for r in got:
        cleaned = ws.sub(" ", texts[r["i"]].lower()).strip(" ")
        assert r["k"] == any(k in cleaned for k in keywords), (texts[r["i"]], keywords)
