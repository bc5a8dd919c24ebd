"""Parquet lake table I/O: whole-table replacement with row counts observed on write.

A table lives at ``<root>/<layer>/<name>``. Every write replaces the whole
table (static overwrite, also for partitioned tables, so a partition absent
from the new rows is gone). The row count comes from an ``Observation`` on
the written rows, so counting never re-runs the plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, layer: str, name: str) -> str:
    """Folder of table ``name`` in ``layer`` under the lake ``root``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


class NotATable(ValueError):
    """Raised instead of replacing a folder that holds more than a table's files."""


def _table_entry(name: str) -> bool:
    return name.startswith(("part-", "_", ".")) or "=" in name


def check_replaceable(df_or_spark, path: str) -> None:
    """Refuse to replace ``path`` unless it is absent or holds only a table's files.

    A table folder holds part files, ``_``/``.``-prefixed files (commit
    markers, checksums) and ``key=value`` partition folders. Anything else
    means the path names some other folder, which an overwrite would delete.
    """
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    stray = [n for n in list_children(spark, path) if not _table_entry(n)]
    if stray:
        raise NotATable(f"{path} holds files that are not part of a table: {stray[:5]}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return the rows written.

    Partitioned tables get a rebalance on the partition columns: adaptive
    execution then splits a crowded partition over several tasks and packs
    small ones together, instead of every task writing a file per partition.
    A folder that is not a table is never replaced (``NotATable``).
    """
    check_replaceable(df, path)
    obs = Observation()
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a lake table; with ``schema``, partition columns get its types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the lake's file system."""
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a progress marker) on the lake's file system."""
    fs, p = _hadoop(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker that appears whole or not at all; fails if there is one already."""
    fs, p = _hadoop(spark, path)
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_marker(spark, draft, text)
    if fs.exists(p) or not fs.rename(_hadoop(spark, draft)[1], p):
        raise FileExistsError(f"{path} was written by another run")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _hadoop(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``; empty when it does not exist."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A text source stored as one file or one row group is read by a single
    task, which would then also do all the cleaning and tokenizing. A large
    source already yields many partitions and is returned unchanged, so no
    shuffle is added where the scan is parallel by itself.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
