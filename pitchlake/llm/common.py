"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.session import run_root

#: White space that separates words, as a character class for Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Several passes can then read it without repeating the work, and a lost
    executor costs none of it.
    """
    path = run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it as long as a column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluated once however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def text_slices(batches: Iterable[pa.RecordBatch], most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes, or one row if that is longer."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, rows * most // max(1, batch.nbytes))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def map_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[..., tuple[list, ...]]],
              *given: str) -> DataFrame:
    """``docs`` with more ``columns`` (DDL) computed from its texts, in Arrow batches.

    ``start`` runs once in each task and returns the function that turns a
    list of texts (null: empty), and one list for each ``given`` column, into
    one list per new column.
    """
    added = StructType.fromDDL(columns)
    types = to_arrow_schema(added).types
    at, names = docs.columns.index("text"), [*docs.columns, *added.names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in text_slices(batches):
            made = work([t or "" for t in part.column(at).to_pylist()], *(part.column(c).to_pylist() for c in given))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(v, t) for v, t in zip(made, types, strict=True))], names)

    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def replace_text(docs: DataFrame, text: str) -> DataFrame:
    """Put the column ``text`` in place of the documents' text, with n_chars to match if there is one."""
    new, same = F.col(text), F.col(text).eqNullSafe(F.col("text"))
    put = {"text": new, "n_chars": F.when(same, F.col("n_chars")).otherwise(
        F.length(new).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else None}
    return docs.select(*((put[c] if c in put else F.col(f"`{c}`")).alias(c) for c in docs.columns if c != text))


def key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key`` in batches sorted by it, one table per run."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i, k in enumerate(keys):
            if i == 0 and (not held or k == last):
                last = k
                continue
            if k != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, start, last = [], i, k
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
