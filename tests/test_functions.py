"""Column expressions: exact rounding, date parsing, outcomes, text cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.aggregates import rounded_mean
from pitchlake.functions.matches import match_outcome, parse_match_date
from pitchlake.functions.text import (
    ACCENTED, collapse_whitespace, fold_case_accents, trim_spaces, word_tokens,
)


def test_rounded_mean_is_exact_half_up(spark):
    # 41 goals in 40 matches is 1.025 exactly; a double mean rounds it down to 1.02
    goals = [(1,)] * 39 + [(2,)]
    df = spark.createDataFrame(goals, "g int")
    assert df.agg(rounded_mean("g", 0)).first()[0] == 1.03
    durations = spark.createDataFrame([(0.125,), (0.13,), (None,)], "d double")
    assert durations.agg(rounded_mean("d")).first()[0] == 0.13  # mean 0.1275 -> 0.13
    nothing = spark.createDataFrame([(None,)], "d double")
    assert nothing.agg(rounded_mean("d")).first()[0] is None


def test_rounded_mean_negative_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(-0.125,), (-0.125,)], "d double")
    assert df.agg(rounded_mean("d")).first()[0] == -0.13


@pytest.mark.parametrize("text,expected", [
    ("2010-08-28 00:00:00", "2010-08-28"), ("2011-01-15", "2011-01-15"),
    ("2012-05-06 13:45", "2012-05-06"), ("", None), ("soon", None), ("2023-02-30", None),
    ("2023-2-3", None), ("2010-08-28T00:00:00", None), (None, None),
])
def test_parse_match_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(
        parse_match_date(F.col("t")).cast("string")).first()[0]
    assert got == expected


def test_outcome_labels(spark):
    rows = [(3, 1), (0, 2), (1, 1), (None, 1)]
    df = spark.createDataFrame(rows, "h long, a long")
    got = [r[0] for r in df.select(match_outcome(F.col("h"), F.col("a"))).collect()]
    assert got == ["home", "away", "draw", "draw"]
    nulls = [r[0] for r in df.select(match_outcome(F.col("h"), F.col("a"), True)).collect()]
    assert nulls == ["home", "away", "draw", None]


def test_whitespace_and_trim(spark):
    raw = " \tReal\r\n  Madrid\x0b\x0cwon \u00a0  "  # a no-break space is not whitespace
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(collapse_whitespace(F.col("t"))).first()[0]
    assert got == "Real Madrid won \u00a0"
    again = spark.createDataFrame([(got,)], "t string").select(
        collapse_whitespace(F.col("t"))).first()[0]
    assert again == got
    assert df.select(trim_spaces(F.lit("\t a \t"))).first()[0] == "\t a \t"


def test_word_tokens_delete_non_letters(spark):
    df = spark.createDataFrame([("Well-played, Atlético! club’s 2-1\tDONE",)], "t string")
    got = [w for w in df.select(word_tokens(F.col("t"))).first()[0] if w]
    assert got == ["wellplayed", "atltico", "clubs", "done"]


def test_accent_folding(spark):
    df = spark.createDataFrame([("Oren de Várk Ñoño Ölzör Çelik",)], "t string")
    assert df.select(fold_case_accents(F.col("t"))).first()[0] == "oren de vark nono olzor celik"
    assert len(ACCENTED) > 200


def test_contains_any_is_literal(spark):
    from pitchlake.functions.text import contains_any
    texts = ["a.c", "abc", r"x\Ey", "(la liga)", "LALIGA"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    needles = [".c", r"\E", "(la", "laliga"]
    got = [r[0] for r in df.select(contains_any(F.col("t"), needles)).collect()]
    assert got == [any(n in t for n in needles) for t in texts] == [True, False, True, True, False]


@pytest.mark.parametrize("values,mean", [
    ([0.1249999999999], 0.12), ([0.12500000000000001, 0.125], 0.13), ([1.0049999999999], 1.0),
    ([float("nan"), 1.0], 1.0), ([float("nan")], None), ([float("inf"), 2.5, None], 2.5)])
def test_mean_keeps_every_digit_and_leaves_out_nan(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(rounded_mean("v")).first()[0] == mean


def test_date_text_ends_with_the_date(spark):
    df = spark.createDataFrame([("2010-08-28\n",), ("2010-08-28",)], "t string")
    assert [r[0] is None for r in df.select(parse_match_date(F.col("t"))).collect()] == [True, False]


def test_accents_fold_to_base_letters(spark):
    df = spark.createDataFrame([("İlkay",), ("Jose\u0301",), ("ÉA",)], "t string")
    assert [r[0] for r in df.select(fold_case_accents(F.col("t"))).collect()] == ["ilkay", "jose", "ea"]
