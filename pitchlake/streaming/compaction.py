"""Merges the small files that a stream leaves in a partitioned table.

A stream adds at least one file to each partition it touches with every
batch. Merging writes a partition's rows into few files under ``_merged`` in
the table's folder, which streams and plain readers pass over. A numbered
record there says which of the stream's files they stand for. It appears in
one step, so whenever a merge is stopped, readers find either the old files or
the new ones, and the stream goes on as if nothing had happened. No file is
deleted: ``replaced_files`` names those that only plain readers still need.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pitchlake.sources.lake import list_children, publish_marker, read_marker, read_table

log = logging.getLogger(__name__)

#: Bytes that one file of a merged partition holds at most, about.
FILE_SIZE = 128 << 20


@dataclass
class _Files:
    """A table's files, by their paths within it: the stream's own, and merged ones with what they replace."""
    number: int
    streamed: list[str]
    merged: list[str] = field(default_factory=list)
    replaced: set[str] = field(default_factory=set)

    @property
    def current(self) -> list[str]:
        return [*(f for f in self.streamed if f not in self.replaced), *self.merged]


def _within(path: str, first: str) -> str:
    """The part of a file's path from its first partition folder on."""
    return path[path.index(f"/{first}=") + 1:]


def _partition(path: str, first: str) -> str:
    return _within(f"/{path}", first).rpartition("/")[0]


def _files(spark: SparkSession, target: str, schema: StructType, first: str) -> _Files:
    names = [n for n in list_children(spark, f"{target}/_merged") if n.endswith(".json")]
    held = json.loads(read_marker(spark, f"{target}/_merged/{names[-1]}")) if names else {"merged": [], "replaced": []}
    streamed = [_within(f, first) for f in read_table(spark, target, schema).inputFiles()]
    return _Files(int(names[-1][:-5]) if names else 0, streamed, held["merged"], set(held["replaced"]))


def _root(path: str) -> str:
    """The folder within the table that holds a file's partition folders: none, or that of one merge."""
    return "/" + "/".join(path.split("/")[:2]) if path.startswith("_merged/") else ""


def _read(spark: SparkSession, target: str, schema: StructType, files: list[str]) -> DataFrame:
    """The rows of some of the table's files, merged or not, each with its file's name in ``_file``."""
    rows = spark.createDataFrame([], StructType([*schema]).add("_file", StringType()))
    for root in sorted(set(map(_root, files))):
        own = [f"{target}/{f}" for f in files if _root(f) == root]
        rows = rows.union(spark.read.schema(schema).option("basePath", target + root).parquet(*own)
                          .select(*schema.names, F.col("_metadata.file_name").alias("_file")))
    return rows


def read_merged(spark: SparkSession, target: str, schema: StructType, partition_by: tuple[str, ...]) -> DataFrame:
    """The table's rows, read from merged files where there are some."""
    files = _files(spark, target, schema, partition_by[0])
    return _read(spark, target, schema, files.current).drop("_file") if files.merged else read_table(spark, target, schema)


def replaced_files(spark: SparkSession, target: str, schema: StructType, partition_by: tuple[str, ...]) -> list[str]:
    """The stream's files, by their paths within the table, that merged ones stand for."""
    return sorted(_files(spark, target, schema, partition_by[0]).replaced)


def merge_small_files(spark: SparkSession, target: str, schema: StructType, partition_by: tuple[str, ...],
                      file_size: int = FILE_SIZE) -> DataFrame:
    """Merge each partition's files and return its number of rows and files.

    A partition with no more files than its size asks for is left as it is,
    so a second run writes nothing.
    """
    target, first = target.rstrip("/"), partition_by[0]
    files = _files(spark, target, schema, first)
    current = files.current
    if not current:
        return spark.createDataFrame([], schema).select(*partition_by, F.lit(0).cast("long").alias("rows"),
                                                        F.lit(0).cast("long").alias("files"))
    folder = F.regexp_extract("path", f"/({first}=.*)/[^/]*$", 1)
    sizes = (spark.read.format("binaryFile").load([f"{target}/{f}" for f in current]).select(folder.alias("folder"), "length")
             .groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))).collect()
    wanted = {r["folder"]: max(1, math.ceil(r["bytes"] / file_size)) for r in sizes}
    crowded = {r["folder"]: wanted[r["folder"]] for r in sizes if r["files"] > wanted[r["folder"]]}
    if crowded:
        old = [f for f in current if _partition(f, first) in crowded]
        place = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in partition_by))
        parts = spark.createDataFrame(list(crowded.items()), "_folder string, _parts int")
        rows = (_read(spark, target, schema, old).withColumn("_folder", place).join(parts, "_folder", "left")
                .withColumn("_part", F.pmod(F.xxhash64(*schema.names), F.coalesce("_parts", F.lit(1)))))
        name = f"_merged/{files.number + 1}-{uuid.uuid4().hex[:12]}"
        (rows.repartition(sum(crowded.values()), "_folder", "_part").select(*schema.names)
         .write.partitionBy(*partition_by).parquet(f"{target}/{name}"))
        new = [f"{name}/{_within(f, first)}" for f in read_table(spark, f"{target}/{name}", schema).inputFiles()]
        files = _Files(files.number + 1, files.streamed, [*(f for f in files.merged if f not in old), *new],
                       files.replaced | {f for f in old if not f.startswith("_merged/")})
        publish_marker(spark, f"{target}/_merged/{files.number:012d}.json",
                       json.dumps({"merged": files.merged, "replaced": sorted(files.replaced)}))
        log.info("%s: %d files of %d partitions became %d", target, len(old), len(crowded), len(new))
    return _read(spark, target, schema, files.current).groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").alias("files"))
