"""Merging a streamed table's files: same rows, fewer files, safe when stopped, and the stream goes on."""

from __future__ import annotations

import glob
import tempfile

import pytest

from pitchlake.operators import cleaning
from pitchlake.plans.inputs import SourceFolder
from pitchlake.schemas import SILVER_FIXTURES
from pitchlake.streaming import compaction, jobs

from .conftest import rows_of


def test_merge_keeps_the_rows_and_the_stream_goes_on(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="pitchlake-merge-")
    target = f"{root}/target"
    matches = SourceFolder(spark, odd).table("league_matches")
    parts = matches.randomSplit([1.0] * 3, seed=4)

    def stream(part) -> None:
        part.repartition(4).write.mode("append").parquet(f"{root}/landing")
        jobs.clean_fixtures_stream(spark, f"{root}/landing", target, f"{root}/checkpoint", 1)

    def stored() -> set[str]:
        return set(glob.glob(f"{target}/**/*.parquet", recursive=True))

    stream(parts[0])
    expected = rows_of(cleaning.clean_fixtures(parts[0]))
    assert rows_of(jobs.read_fixtures(spark, target)) == expected

    def stop(*args):
        raise InterruptedError("stop for the test")
    with monkeypatch.context() as patched:  # after the new files are written, before they count
        patched.setattr(compaction, "publish_marker", stop)
        with pytest.raises(InterruptedError):
            jobs.compact_fixtures(spark, target)
    assert rows_of(jobs.read_fixtures(spark, target)) == expected

    report = jobs.compact_fixtures(spark, target).collect()
    assert report and all(r["files"] == 1 for r in report) and sum(r["rows"] for r in report) == sum(expected.values())
    assert rows_of(jobs.read_fixtures(spark, target)) == expected
    files = stored()
    assert {tuple(r) for r in jobs.compact_fixtures(spark, target).collect()} == {tuple(r) for r in report}
    assert stored() == files  # nothing left to merge

    stream(parts[1].union(parts[2]))
    everything = rows_of(cleaning.clean_fixtures(matches))
    assert rows_of(jobs.read_fixtures(spark, target)) == everything
    assert all(r["files"] == 1 for r in jobs.compact_fixtures(spark, target).collect())
    assert rows_of(jobs.read_fixtures(spark, target)) == everything
    plain = spark.read.schema(SILVER_FIXTURES).parquet(target).select(*cleaning.FIXTURE_COLUMNS)
    assert rows_of(plain) == everything  # readers that know nothing of the merge
    assert compaction.replaced_files(spark, target, SILVER_FIXTURES, jobs.FIXTURE_PARTITIONS)


def test_large_partitions_keep_several_files(spark, odd):
    root = tempfile.mkdtemp(prefix="pitchlake-merge-")
    fixtures = cleaning.clean_fixtures(SourceFolder(spark, odd).table("league_matches"))
    one_month = fixtures.selectExpr("* except (year, month)", "2020 as year", "1 as month").select(*SILVER_FIXTURES.names)
    one_month.repartition(40).write.partitionBy("year", "month").parquet(f"{root}/table")
    report = compaction.merge_small_files(spark, f"{root}/table", SILVER_FIXTURES, jobs.FIXTURE_PARTITIONS, file_size=30_000).collect()
    assert [r["rows"] for r in report] == [one_month.count()] and 1 < report[0]["files"] < 40


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="pitchlake-merge-")
    assert compaction.merge_small_files(spark, path, SILVER_FIXTURES, jobs.FIXTURE_PARTITIONS).isEmpty()
