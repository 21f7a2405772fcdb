"""Column expressions over the ordered timetable array of a journey document.

They use individual fields of the array, such as ``timetable_rows.actual_time``, so Spark can prune
the other nested columns. A row is *measured* once it has an actual time; the delay on any other
row is a forecast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    get,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stopclock.functions.columns import ColumnOrName, as_column, coalesce_to_zero
from stopclock.schemas import CAUSE


def first_element(values: ColumnOrName) -> Column:
    """Return the first element, or null if the array is null or empty."""
    return get(values, 0)


def last_element(values: ColumnOrName) -> Column:
    """Return the last element, or null if the array is null or empty."""
    return try_element_at(values, lit(-1))


def measured_delays(timetable: ColumnOrName) -> Column:
    """Return an array with each measured row's delay (0 if missing) and null for other rows."""
    timetable = as_column(timetable)
    return zip_with(
        timetable["actual_time"],
        timetable["difference_minutes"],
        lambda actual, delay: when(actual != "", coalesce_to_zero(delay)),
    )


def has_finished(delays: ColumnOrName) -> Column:
    """Check whether the last row is measured, given the output of ``measured_delays``."""
    return last_element(delays).isNotNull()


def is_running(delays: ColumnOrName) -> Column:
    """Check whether a journey has started but not finished, given its ``measured_delays``."""
    return array_max(delays).isNotNull() & ~has_finished(delays)


def worst_index(delays: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum delay, or null if no delay is positive."""
    max_delay = array_max(delays)
    return when(max_delay > 0, (array_position(delays, max_delay) - 1).cast("int"))


def last_measured_index(delays: ColumnOrName) -> Column:
    """Return the zero-based index of the last measured row, or null if there is none."""
    return array_max(
        transform(delays, lambda delay, index: when(delay.isNotNull(), index))
    )


def peak_delay_cause(delays: ColumnOrName, causes: ColumnOrName) -> Column:
    """Return the primary cause from the last row that increased the running maximum delay.

    A new maximum without causes carries forward the cause of the previous maximum, because causes
    are usually reported where a delay starts rather than where it peaks.
    """

    def build_state(max_delay: Column, cause: Column) -> Column:
        return struct(max_delay.alias("record"), cause.alias("cause"))

    def merge(acc: Column, row: Column) -> Column:
        cause = when(size(row["causes"]) > 0, first_element(row["causes"]))
        new_state = build_state(row["delay"], cause.otherwise(acc["cause"]))
        return when(row["delay"] > acc["record"], new_state).otherwise(acc)

    rows = arrays_zip(
        as_column(delays).alias("delay"), as_column(causes).alias("causes")
    )
    return aggregate(rows, build_state(lit(0), lit(None).cast(CAUSE.table)), merge)[
        "cause"
    ]
