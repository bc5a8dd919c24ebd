"""Match-level expressions: outcome labels and lenient date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME, AWAY, DRAW = "home", "away", "draw"

# A calendar date written yyyy-MM-dd, alone or followed by a space and a
# time of day (HH:mm, HH:mm:ss or HH:mm:ss.fraction).
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"


def match_outcome(home: Column, away: Column, null_when_missing: bool = False) -> Column:
    """'home' when home > away, 'away' when smaller, else 'draw'.

    A missing score gives 'draw' unless ``null_when_missing`` asks for NULL.
    """
    label = F.when(home > away, HOME).when(home < away, AWAY).otherwise(DRAW)
    if null_when_missing:
        return F.when(home.isNull() | away.isNull(), F.lit(None).cast("string")).otherwise(label)
    return label


def parse_match_date(text: Column) -> Column:
    """The calendar day of a match date text, NULL when it is not a valid date.

    Never fails the job: empty strings, impossible days (2023-02-30) and other
    shapes give NULL.
    """
    shaped = text.rlike(DATE_TEXT)
    return F.when(shaped, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
