"""Punctuality measures shared by all tables and reports.

The aggregates read the ``is_late`` and ``difference_minutes`` columns. A stop with a null delay is
neither on time nor late, but it still counts towards the total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from stopclock.functions.columns import ColumnOrName, as_column, integer_divide


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 1
) -> Column:
    """Return the ratio of non-negative integers rounded half up, or null if the denominator is 0.

    Rounding uses integer arithmetic, since a double can fall just below an exact half.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**decimals
    scaled_ratio = integer_divide(
        numerator * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator > 0, scaled_ratio / scale)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place; null if the total is 0."""
    return ratio(as_column(part) * 100, total)


def exact_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if the total is 0."""
    return try_divide(as_column(part) * 100.0, total)


def to_tenths(value: ColumnOrName) -> Column:
    """Convert a value with one decimal place to integer tenths so that sums are exact."""
    return F.round(as_column(value) * 10).cast("long")


def on_time_count() -> Column:
    """Count the stops where ``is_late`` is false."""
    return count_if(~col("is_late"))


def late_count() -> Column:
    """Count the stops where ``is_late`` is true."""
    return count_if("is_late")


def punctuality_pct() -> Column:
    """Compute on-time stops as a percentage of all stops in the group."""
    return percentage(on_time_count(), count("*"))


def mean_positive_delay() -> Column:
    """Average the positive delays to one decimal place; null if there are none."""
    positive_delay = when(col("difference_minutes") > 0, col("difference_minutes"))
    return ratio(F.sum(positive_delay), count(positive_delay))
