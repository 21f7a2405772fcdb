"""Sessionization and run detection (gaps and islands), computed per time slot and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, struct, when

from stopclock.functions.clock import SECONDS_PER_HOUR, add_seconds, time_slot


def aggregate_slot_spans(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate rows into one span (``started_at``, ``ended_at``) per key and ``slot``.

    The slot length equals the session gap, so a slot never contains a session boundary. This is a
    plain aggregation that bounds the spans per key by the number of slots in its history.
    """
    return df.groupBy(*key_cols, time_slot(time_col, gap_seconds).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *agg_exprs,
    )


def with_session(
    spans: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-key ``session`` id grouping spans that overlap or are within ``gap_seconds``."""
    window = Window.partitionBy(*key_cols).orderBy("started_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    session_expiry = add_seconds(F.max("ended_at").over(preceding_window), gap_seconds)
    flagged = spans.withColumn("_opens", col("started_at") > session_expiry)
    return flagged.withColumn("session", count_if("_opens").over(window)).drop("_opens")


def find_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    state: Column,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same key and ``state`` into one row per run.

    ``order`` must start with the time column and be unique within a key. A run also ends at a gap
    longer than ``max_gap_seconds``. Returns the key columns, ``state``, ``first`` (a struct of the
    first row's ``order`` columns), ``ended_at``, ``row_count`` and ``followed_at`` (the start of
    the key's next run).

    Runs are first computed within each hour. Only an hour's first and last runs can cross its
    boundaries, so at most two runs per hour are shuffled to the per-key merge.
    """
    started_at = col(f"first.{order[0]}")

    def continues_run(window: WindowSpec) -> Column:
        previous_end = lag("ended_at").over(window)
        same_state = previous_end.isNotNull() & col("state").eqNullSafe(
            lag("state").over(window)
        )
        if max_gap_seconds is None:
            return same_state
        return same_state & (started_at <= add_seconds(previous_end, max_gap_seconds))

    def merge_runs(
        runs: DataFrame, window: WindowSpec, is_continuation: Column
    ) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            runs.withColumn("_opens", ~is_continuation)
            .withColumn("_run", count_if("_opens").over(running_window))
            .groupBy(*key_cols, "_lane", "_run", "state")
            .agg(
                F.min("first").alias("first"),
                F.max("ended_at").alias("ended_at"),
                F.sum("row_count").alias("row_count"),
                F.max("followed_at").alias("followed_at"),
            )
            .withColumn(
                "followed_at", coalesce("followed_at", lead(started_at).over(window))
            )
        )

    run_window = Window.partitionBy(*key_cols, "_lane").orderBy("first")
    hour = time_slot(started_at, SECONDS_PER_HOUR)
    single_row_runs = df.select(
        *key_cols,
        state.alias("state"),
        struct(*order).alias("first"),
        col(order[0]).alias("ended_at"),
        lit(1).alias("row_count"),
        lit(None).cast("timestamp").alias("followed_at"),
    )
    hourly_runs = merge_runs(
        single_row_runs.withColumn("_lane", hour), run_window, continues_run(run_window)
    )

    # Inner runs stay partitioned by hour; a key's boundary runs share the null `_lane` partition.
    is_inner = (col("_run") > 1) & col("followed_at").isNotNull()
    crosses_hour = hour != lag(hour).over(run_window)
    merged_runs = merge_runs(
        hourly_runs.withColumn("_lane", when(is_inner, hour)),
        run_window,
        continues_run(run_window) & crosses_hour,
    )
    return merged_runs.drop("_lane", "_run")
