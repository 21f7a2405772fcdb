"""Row counts, summaries and previews for monitoring the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit

from stopclock.plans.layers import RAW_TABLES
from stopclock.sources import layout
from stopclock.sources.staging import looks_like_journey_file
from stopclock.sources.warehouse import Warehouse

_COUNTED_LAYERS = {
    "raw_stops": layout.RAW_FACT,
    "raw_trains": layout.RAW_TRAINS,
    "silver_stops": layout.SILVER_FACT,
    "gold_stations": layout.GOLD_STATIONS,
    "gold_days": layout.GOLD_DAILY,
}
_PREVIEW_COLUMNS = (
    "departure_date",
    "train_number",
    "scheduled_time",
    "station_code",
    "stop_type",
    "actual_time",
    "difference_minutes",
    "cancelled",
    "stop_id",
    "train_key",
    "is_late",
)


def count_layer_rows(
    warehouse: Warehouse, staged_files: DataFrame | None = None
) -> DataFrame:
    """Return the ``row_count`` of each ``layer``, or null if its table does not exist yet.

    Journey files are counted from ``staged_files`` if provided, otherwise from the staging table.
    """
    staging = warehouse[layout.STAGED_FILES]
    files = staging.read_if_stored() if staged_files is None else staged_files
    tables = {
        "staged_files": (
            None if files is None else files.filter(looks_like_journey_file())
        ),
        **{
            layer: warehouse[spec].read_if_stored()
            for layer, spec in _COUNTED_LAYERS.items()
        },
    }
    placeholder_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(None).cast("long")
    )
    counts = [
        (placeholder_df if df is None else df.agg(count("*"))).select(lit(layer), "*")
        for layer, df in tables.items()
    ]
    return reduce(DataFrame.union, counts).toDF("layer", "row_count")


def summarize_star_schema(warehouse: Warehouse) -> DataFrame:
    """Return the row count and date range of each raw star schema table and the rejected stops."""
    summaries = []
    for name, spec in {**RAW_TABLES, "rejected_stops": layout.REJECTED_STOPS}.items():
        table = warehouse[spec]
        df = table.read() if table.exists() else warehouse.spark.range(0)
        df = df.withColumnRenamed("date_day", "departure_date")
        date_col = (
            "departure_date"
            if "departure_date" in df.columns
            else lit(None).cast("date")
        )
        summaries.append(
            df.agg(lit(name), count("*"), F.min(date_col), F.max(date_col))
        )
    columns = ["table_name", "row_count", "first_date", "last_date"]
    return reduce(DataFrame.union, summaries).toDF(*columns)


def preview_rows(df: DataFrame, columns: Sequence[str], limit: int = 8) -> DataFrame:
    """Select and sort by the ``columns`` present in ``df``, and return the first ``limit`` rows."""
    available_columns = [name for name in columns if name in df.columns]
    return (
        df.select(available_columns)
        .orderBy(*map(asc_nulls_last, available_columns))
        .limit(limit)
    )


def preview_layers(warehouse: Warehouse, bronze: DataFrame | None = None) -> DataFrame:
    """Preview the latest date in bronze and the raw and silver fact tables, labelled by ``layer``.

    ``bronze`` overrides the stored bronze table. Columns missing from a layer are null.
    """
    latest_by_layer = {
        "bronze": (
            warehouse[layout.BRONZE_STOPS].read_newest() if bronze is None else bronze
        ),
        "raw": warehouse[layout.RAW_FACT].read_newest(),
        "silver": warehouse[layout.SILVER_FACT].read_newest(),
    }
    previews = (
        preview_rows(df, _PREVIEW_COLUMNS).select(lit(layer).alias("layer"), "*")
        for layer, df in latest_by_layer.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), previews)
