"""Readers and writers: round trips through JDBC, SQLite, JSON, CSV and the lake."""

from __future__ import annotations

import json
import os
import sqlite3
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchlake.schemas import ARTICLES, COUNTRY_DATABASE, MATCH_FEED
from pitchlake.sources.lake import read_table, write_table
from tests.conftest import plan_text

TEAM_ROWS = [
    (1, "Reds"), (2, ""), (3, None), (5, "Ünïcode “quoted” name"), (8, "x" * 5000),
    (13, "Blues"), (None, "no key"), (21, "Reds"),
]


def _derby_url(spark, folder: str, name: str) -> str:
    """An embedded Derby database in ``folder``, its log kept beside it."""
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file",
                                                         f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/{name};create=true"


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_overwrite_replaces_whole_table(spark):
    path = tempfile.mkdtemp(prefix="pitchlake-lake-") + "/news"
    first = spark.range(50).withColumn("x", F.lit("old")).repartition(3)
    assert write_table(first, path) == 50
    second = spark.range(7).withColumn("x", F.lit("new"))
    assert write_table(second, path) == 7
    assert _counter(read_table(spark, path)) == Counter((i, "new") for i in range(7))
    assert write_table(spark.range(0).withColumn("x", F.lit("none")), path) == 0


def test_partitioned_overwrite_and_year_pruning(spark):
    path = tempfile.mkdtemp(prefix="pitchlake-lake-") + "/fixtures"
    rows = [(i, 2010 + i % 3, 1 + i % 2) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, year int, month int")
    assert write_table(df, path, ("year", "month")) == 30
    fewer = df.filter(F.col("month") == 1)
    write_table(fewer, path, ("year", "month"))
    back = read_table(spark, path)
    assert back.count() == fewer.count()
    assert {r["month"] for r in back.collect()} == {1}
    one_year = back.filter(F.col("year") == 2011)
    assert "PartitionFilters: [isnotnull(year" in plan_text(one_year)
    assert {r["year"] for r in one_year.collect()} == {2011}


def test_write_refuses_to_replace_other_folders(spark):
    from pitchlake.sources.lake import NotATable
    folder = tempfile.mkdtemp(prefix="pitchlake-lake-")
    with open(os.path.join(folder, "notes.txt"), "w") as out:
        out.write("keep me")
    with pytest.raises(NotATable):
        write_table(spark.range(3), folder)
    assert open(os.path.join(folder, "notes.txt")).read() == "keep me"
