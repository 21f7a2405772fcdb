"""Top-N rows, running totals, ranks and exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, struct, when

from stopclock.functions.columns import ColumnOrName, as_column
from stopclock.session import checkpoint


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each input partition sends at most
    ``limit`` rows per key, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_per_key(df, key_cols, order, 1, "_rank").drop("_rank")


def with_running_total(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
    buckets: Sequence[Column] = (),
) -> DataFrame:
    """Add the cumulative (``running_total``) and overall (``key_total``) ``weight`` per key.

    Without ``buckets``, a single task sorts each key, which suits keys of bounded size. Buckets
    are coarser expressions that must be non-decreasing in ``order``. When given, each bucket is
    sorted independently and only the bucket subtotals are combined. The input is then
    checkpointed, since both sides of the join read it.
    """
    if not buckets:
        window = Window.partitionBy(*key_cols).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.sum(weight)
        return df.withColumns(
            {
                "running_total": total.over(running_window),
                "key_total": total.over(full_window),
            }
        )

    # A struct sorts field by field and, as a join key, treats null fields as equal.
    bucket_key = struct(
        *key_cols, *(value.alias(f"band_{n}") for n, value in enumerate(buckets))
    )
    bucketed = checkpoint(df.withColumn("_band", bucket_key))
    subtotals = bucketed.groupBy("_band", *key_cols).agg(
        F.sum(weight).alias("_subtotal")
    )
    offsets = with_running_total(subtotals, key_cols, ["_band"], "_subtotal").select(
        "_band", (col("running_total") - col("_subtotal")).alias("_offset"), "key_total"
    )
    return (
        with_running_total(bucketed, ["_band"], order, weight)
        .drop("key_total")
        .join(offsets, "_band")
        .withColumn("running_total", col("running_total") + col("_offset"))
        .drop("_band", "_offset")
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    key_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    buckets: Sequence[Column] = (),
) -> DataFrame:
    """Add a 1-based row number per key. See ``with_running_total`` for ``buckets``."""
    numbered = with_running_total(df, key_cols, order, lit(1), buckets)
    return numbered.select(
        *df.columns, col("running_total").cast("int").alias(rank_col)
    )


def value_at(value: ColumnOrName, position: Column) -> Column:
    """Return an aggregate expression for the value at a 0-based ``position``.

    Requires the output of ``with_running_total`` ordered by ``value``.
    """
    return F.min(when(col("running_total") > position, as_column(value)))


def quantile(value: ColumnOrName, fraction: float) -> Column:
    """Return an aggregate expression for an exact, linearly interpolated quantile.

    Requires the output of ``with_running_total`` ordered by ``value``.
    """
    position = (col("key_total") - 1) * fraction
    lower = value_at(value, floor(position))
    upper = value_at(value, ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def lower_median(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the lower median.

    Requires the output of ``with_running_total`` ordered by ``value``.
    """
    return value_at(value, floor((col("key_total") - 1) / 2))
