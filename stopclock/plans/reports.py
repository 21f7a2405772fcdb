"""Job that writes all dashboard datasets from a single snapshot of the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stopclock.operators import daily_reports, gold, station_reports
from stopclock.operators.stops import filter_commercial_arrivals
from stopclock.rules import RANKING_LENGTH, REPORT_MIN_STOPS
from stopclock.schemas import STOP_KEY
from stopclock.session import checkpoint, checkpoint_concurrently
from stopclock.sources import layout
from stopclock.sources.warehouse import Warehouse

# Maps each dataset to its total and on-time arrival count columns.
_ARRIVAL_COUNTS = {
    "daily": ("total_stops", "on_time_stops"),
    "weekday": ("total_stops", "on_time_stops"),
    "station_daily": ("stops", "on_time_stops"),
    "stations": ("stop_count", "on_time_count"),
    "map": ("stop_count", "on_time_count"),
    "best": ("stop_count", "on_time_count"),
    "worst": ("stop_count", "on_time_count"),
}
_MEASURED_COLUMNS = (
    "actual_time",
    "difference_minutes",
    "is_late",
    "commercial_stop",
    "cancelled",
)


def refresh_reports(
    warehouse: Warehouse,
    stops: DataFrame,
    dim_stations: DataFrame,
    min_stops: int = REPORT_MIN_STOPS,
    ranking_length: int = RANKING_LENGTH,
) -> None:
    """Rebuild and overwrite the seven dashboard datasets.

    ``stops`` is read once and checkpointed, so the datasets stay consistent even if the fact table
    is updated concurrently.
    """
    arrivals = checkpoint(
        filter_commercial_arrivals(stops).select(*STOP_KEY, *_MEASURED_COLUMNS)
    )
    daily, stations = checkpoint_concurrently(
        gold.compute_daily_punctuality(arrivals),
        gold.compute_station_punctuality(arrivals, dim_stations, min_stops),
    )
    rankings = station_reports.rank_stations(stations, ranking_length, min_stops)
    datasets = {
        "daily": daily,
        "weekday": daily_reports.compute_weekday_punctuality(daily),
        "station_daily": station_reports.station_daily(arrivals),
        "stations": stations,
        "map": station_reports.station_map(stations, min_stops),
        "best": rankings.filter(col("ranking") == "best"),
        "worst": rankings.filter(col("ranking") == "worst"),
    }
    warehouse.replace_all({layout.REPORTS[name]: df for name, df in datasets.items()})


def summarize_reports(warehouse: Warehouse) -> DataFrame:
    """Return row, arrival and on-time arrival counts per stored dataset for reconciliation."""
    totals = [
        warehouse[layout.REPORTS[name]]
        .read()
        .agg(lit(name), count("*"), *map(F.sum, count_columns))
        for name, count_columns in _ARRIVAL_COUNTS.items()
    ]
    columns = ["dataset", "row_count", "arrivals", "on_time_arrivals"]
    return reduce(DataFrame.union, totals).toDF(*columns).fillna(0)
