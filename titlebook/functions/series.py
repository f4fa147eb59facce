"""Column expressions for the season, score and date range of a best-of-seven series."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, pmod, regexp_extract, when

WINS_NEEDED = 4
MONTH_LENGTHS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
DAYS_BEFORE_MONTH = [0, *accumulate(MONTH_LENGTHS[:-1])]
DAYS_IN_YEAR = sum(MONTH_LENGTHS)
DATE_RANGE = r"\A([0-9]{1,2})\.([0-9]{1,2})-([0-9]{1,2})\.([0-9]{1,2})\z"


def decade_of(season: Column) -> Column:
    """Round a season down to a multiple of ten, so -1 maps to -10."""
    return (season.cast("long") - pmod(season, lit(10))).try_cast("int")


def games_played(score: Column) -> Column:
    """Return the game count for a score from ``4-0`` to ``4-3``, or null for any other value."""
    return coalesce(
        *[
            when(score == f"{WINS_NEEDED}-{losses}", WINS_NEEDED + losses)
            for losses in range(WINS_NEEDED)
        ]
    )


def _day_of_year(month: Column, day: Column) -> Column:
    month_length = get(lit(MONTH_LENGTHS), month - 1)
    return when(
        day.between(1, month_length), get(lit(DAYS_BEFORE_MONTH), month - 1) + day
    )


def days_spanned(date_range: Column) -> Column:
    """Return the inclusive day count of a ``month.day-month.day`` range, or null if invalid.

    The range has no year, so a 365-day year is assumed. It may cross a year boundary.
    """
    start_month, start_day, end_month, end_day = (
        when(
            date_range.rlike(DATE_RANGE),
            regexp_extract(date_range, DATE_RANGE, group).cast("int"),
        )
        for group in range(1, 5)
    )
    elapsed_days = _day_of_year(end_month, end_day) - _day_of_year(
        start_month, start_day
    )
    return pmod(elapsed_days, lit(DAYS_IN_YEAR)) + 1
