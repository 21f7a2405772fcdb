"""Reconstruct complete journeys from the archive, in route order.

The fact table merges repeat visits to a station and mixes rows from different loads. Neither suits
route analysis, so each journey is read exactly as it appears in its latest load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    date_add,
    desc,
    first,
    get,
    lag,
    last,
    max_by,
    min_by,
    posexplode,
    rank,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from stopclock.algorithms.ranking import first_per_key
from stopclock.functions.clock import local_instant
from stopclock.functions.columns import ColumnOrName, coalesce_to_zero
from stopclock.functions.timetable import first_element, last_element
from stopclock.operators.stops import FILE_ORDER, drop_null_rows
from stopclock.rules import ARRIVAL, DEPARTURE
from stopclock.schemas import JOURNEY_KEY

ROUTE_KEY = ("origin", "destination")
LOAD_KEY = (*JOURNEY_KEY, "ingested_at")

_BLOCK_BITS = 8


def convert_to_archive(file_rows: DataFrame) -> DataFrame:
    """Convert bronze rows from staged files to the archive format used by route analyses.

    Files have no ingestion timestamp. Each journey's last document becomes its only load, with
    ``ingested_at`` set to the end of the file's date.
    """
    *document_order, _ = FILE_ORDER
    ingested_at = local_instant(date_add("file_date", 1), hour=0)
    valid_rows = file_rows.filter(col("train_number").isNotNull())
    return filter_latest_load(valid_rows, document_order).withColumn(
        "ingested_at", ingested_at
    )


def is_route_row() -> Column:
    """Return whether a row is part of a route: ``station_code`` and ``stop_seq`` are non-null."""
    return col("station_code").isNotNull() & col("stop_seq").isNotNull()


def at_first_row(value: ColumnOrName, where: Column | bool = True) -> Column:
    """Build an aggregate that takes ``value`` from a load's first route row matching ``where``."""
    return min_by(value, when(is_route_row() & where, col("stop_seq")))


def at_last_row(value: ColumnOrName, where: Column | bool = True) -> Column:
    """Build an aggregate that takes ``value`` from a load's last route row matching ``where``."""
    return max_by(value, when(is_route_row() & where, col("stop_seq")))


def build_route_end_aggregates() -> dict[str, Column]:
    """Build aggregates for a load's ``origin`` and ``destination``."""
    return {
        "origin": at_first_row("station_code"),
        "destination": at_last_row("station_code"),
    }


def summarise_journeys(archive: DataFrame, **measures: Column) -> DataFrame:
    """Return one row per journey: its latest load key and ``measures`` aggregated over that load.

    The measures must ignore duplicates, as ``at_first_row`` and ``at_last_row`` do. Only one
    summary per load then needs to be shuffled, rather than individual rows.
    """
    loads = _drop_null_load_keys(archive).groupBy(*LOAD_KEY)
    summaries = loads.agg(*(measure.alias(name) for name, measure in measures.items()))
    return first_per_key(summaries, JOURNEY_KEY, [desc("ingested_at")])


def filter_latest_load(
    df: DataFrame, load_order: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Keep the rows from each journey's latest load. Expects deduplicated input."""
    load_window = Window.partitionBy(*JOURNEY_KEY).orderBy(*map(desc, load_order))
    return (
        df.withColumn("_age", rank().over(load_window)).filter("_age = 1").drop("_age")
    )


def journey_rows(
    archive: DataFrame, *columns: str, peak_of: str = "stop_seq"
) -> DataFrame:
    """Return each journey's rows that have a station and position, with journey-level context.

    In addition to the key, ``stop_seq``, ``station_code`` and ``columns``, each row has the
    journey's ``origin``, ``destination`` and ``row_count``, its 1-based ``place``, and the
    preceding row as the struct ``previous``. ``is_peak`` flags the first maximum of ``peak_of``.

    Rows are pre-aggregated into blocks of 256 positions, which deduplicates them before the shuffle
    and bounds array sizes. Only block summaries are windowed per journey, so any length is safe.
    """
    block = shiftright(coalesce_to_zero("stop_seq"), _BLOCK_BITS).alias("block")
    distinct_rows = collect_set(
        when(is_route_row(), struct("stop_seq", "station_code", *columns))
    )
    blocks = (
        _drop_null_load_keys(archive)
        .groupBy(*LOAD_KEY, block)
        .agg(sort_array(distinct_rows).alias("rows"))
    )
    index = col("index")
    return (
        blocks.join(_compute_block_contexts(blocks, peak_of), [*LOAD_KEY, "block"])
        .select("*", posexplode("rows").alias("index", "row"))
        .select(
            *JOURNEY_KEY,
            *ROUTE_KEY,
            "row_count",
            (col("rows_before") + index + 1).alias("place"),
            "row.*",
            coalesce(get("rows", index - 1), "row_before").alias("previous"),
            (col("row.stop_seq") == col("peak_seq")).alias("is_peak"),
        )
    )


def build_legs(archive: DataFrame, *columns: str) -> DataFrame:
    """Pair consecutive departure and arrival rows into legs, ``from_station`` to ``to_station``.

    ``columns`` are included for both endpoints, in the ``departure`` and ``arrival`` structs.
    """
    route_rows = journey_rows(archive, "stop_type", *columns)
    is_leg = (col("previous.stop_type") == DEPARTURE) & (col("stop_type") == ARRIVAL)
    return route_rows.filter(is_leg).select(
        col("previous.station_code").alias("from_station"),
        col("station_code").alias("to_station"),
        col("previous").alias("departure"),
        struct("stop_seq", *columns).alias("arrival"),
    )


def measured_delay() -> Column:
    """Return a row's delay, or null without an actual time, as it is then only a forecast."""
    return when(col("actual_time").isNotNull(), col("difference_minutes"))


def _compute_block_contexts(blocks: DataFrame, peak_of: str) -> DataFrame:
    """Compute journey attributes, row offset and preceding row for each block of a latest load."""
    values = col("rows")[peak_of]
    peak = get("rows", (array_position(values, array_max(values)) - 1).cast("int"))
    block_summaries = blocks.select(
        *LOAD_KEY,
        "block",
        size("rows").alias("size"),
        first_element("rows.station_code").alias("first_station"),
        last_element("rows").alias("last_row"),
        # Bitwise NOT reverses the stop_seq order, so max() breaks ties by the earliest row.
        struct(peak[peak_of], bitwise_not(peak["stop_seq"]).alias("earliness")).alias(
            "peak"
        ),
    )
    journey_window = Window.partitionBy(*JOURNEY_KEY).orderBy("block")
    full_window = journey_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = journey_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        filter_latest_load(block_summaries)
        .filter(col("size") > 0)
        .select(
            *LOAD_KEY,
            "block",
            first("first_station").over(full_window).alias("origin"),
            last("last_row.station_code").over(full_window).alias("destination"),
            F.sum("size").over(full_window).alias("row_count"),
            bitwise_not(F.max("peak").over(full_window)["earliness"]).alias("peak_seq"),
            coalesce_to_zero(F.sum("size").over(preceding_window)).alias("rows_before"),
            lag("last_row").over(journey_window).alias("row_before"),
        )
    )


def _drop_null_load_keys(archive: DataFrame) -> DataFrame:
    return drop_null_rows(archive, *LOAD_KEY)
