"""Source key checks: completeness and uniqueness before joining or counting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: rows, NULLs, distinct non-NULL values and values found in several rows.

    Counting per value is a partially aggregated group-by, so a value that
    fills a third of the table still costs one row per task.
    """
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_values"),
        F.count("v").alias("distinct_values"),
        F.count(F.when(F.col("v").isNotNull() & (F.col("n") > 1), True)).alias("repeated_values"),
    ).select(F.lit(table).alias("table"), F.lit(column).alias("column"),
             F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
             F.col("null_values").cast("bigint").alias("null_values"),
             F.col("distinct_values").cast("bigint").alias("distinct_values"),
             F.col("repeated_values").cast("bigint").alias("repeated_values"))


def key_checks(checks: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """Profiles of several (table, column, DataFrame) key columns, one row each."""
    out = None
    for table, column, df in checks:
        part = key_profile(df, table, column)
        out = part if out is None else out.unionByName(part)
    return out


KEY_CHECK_COLUMNS = [
    ("teams", "team_api_id"), ("leagues", "id"), ("countries", "id"), ("league_matches", "id"),
    ("league_matches", "match_api_id"), ("match_feed", "match_id"), ("match_events", "id"),
]


def key_check_sql() -> str:
    """Reference SQL (DuckDB) for the key checks over the raw tables."""
    parts = []
    for table, column in KEY_CHECK_COLUMNS:
        parts.append(f"""
SELECT '{table}' AS "table", '{column}' AS "column", sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_values,
       count(v)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE v IS NOT NULL AND n > 1)::BIGINT AS repeated_values
FROM (SELECT "{column}" AS v, count(*) AS n FROM {table} GROUP BY 1)""")
    return "\nUNION ALL".join(parts)


KEY_CHECKS_SQL = key_check_sql()
