"""Aggregate expressions with exact decimal rounding.

``round(avg(x), 2)`` on doubles can land on the wrong side of a half-way
point (41 goals in 40 matches is 1.025, which a double holds as 1.02499...).
The expressions here keep the sum as an exact scaled integer and round with
integer division, so the result is the exact mean rounded half away from
zero, whatever the partitioning or the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept from a double before summing: a double has at most 17 significant digits.
DOUBLE_SCALE = 18


def _measured(column: str, scale: int) -> Column:
    """The value, or NULL for a double that is no measurement (NaN, infinite, 1e19 and beyond)."""
    value = F.col(column)
    return value if scale == 0 else F.when(F.abs(value) < 1e19, value)


def scaled_units(column: str, scale: int) -> Column:
    """The value times 10**scale as an exact DECIMAL(38,0); NULL stays NULL."""
    value = _measured(column, scale)
    if scale == 0:
        return value.cast("decimal(38,0)")
    return (value.cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("decimal(38,0)")


def mean_parts(column: str, scale: int = DOUBLE_SCALE) -> tuple[Column, Column]:
    """Aggregates (exact scaled sum, non-NULL count) from which a mean is rounded.

    Streaming jobs keep these two in state and round only at output.
    """
    return F.sum(scaled_units(column, scale)), F.count(_measured(column, scale))


def round_mean_of_parts(units: Column, count: Column, scale: int = DOUBLE_SCALE,
                        digits: int = 2) -> Column:
    """Exact mean ``units / (count * 10**scale)`` rounded half up to ``digits``.

    NULL when count is 0. Negative means round half away from zero, as
    Spark's ``round`` does.
    """
    n = count.cast("decimal(38,0)")
    unit = F.lit(10 ** scale).cast("decimal(38,0)")
    num = F.abs(units) * F.lit(2 * 10 ** digits) + n * unit
    den = n * unit * F.lit(2)
    q = F.call_function("div", num, den)
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(count == 0, F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** digits))
    )


def rounded_mean(column: str, scale: int = DOUBLE_SCALE, digits: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values rounded half up to ``digits``.

    Use ``scale=0`` for integer columns and the default for doubles, whose
    NaN and infinite values are left out like NULL.
    """
    units, count = mean_parts(column, scale)
    return round_mean_of_parts(units, count, scale, digits)


def sort_columns(spec) -> list[Column]:
    """Sort columns from names; a leading '-' sorts that column descending."""
    return [F.desc(s[1:]) if s.startswith("-") else F.asc(s) for s in spec]
