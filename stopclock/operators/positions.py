"""Transformations for train position reports and their trajectories over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stopclock.algorithms.asof import asof_join
from stopclock.algorithms.intervals import find_runs, aggregate_slot_spans, with_session
from stopclock.algorithms.nearest import with_nearest_site
from stopclock.functions import geo, timetable
from stopclock.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    seconds_between,
    time_slot,
)
from stopclock.functions.columns import coalesce_to_zero
from stopclock.functions.labels import speed_band
from stopclock.schemas import JOURNEY_KEY

TRACKING_GAP_SECONDS = 600
MIN_STANDSTILL_SECONDS = 300
SPEED_WINDOW_SECONDS = 900
SPEED_SLIDE_SECONDS = 300
MATCH_SECONDS = 120


def flat_reports(positions: DataFrame) -> DataFrame:
    """Flatten the nested location into ``lat`` and ``lon`` columns."""
    return positions.withColumns(
        {"lat": geo.latitude("geo_location"), "lon": geo.longitude("geo_location")}
    ).drop("geo_location")


def deduplicate_reports(positions: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``report_id``, ``train_number`` and ``columns``.

    Assumes that duplicate reports are exact copies.
    """
    return (
        flat_reports(positions).select("report_id", "train_number", *columns).distinct()
    )


def get_latest_reports(positions: DataFrame) -> DataFrame:
    """Return each train's latest report by event time, then receipt order. Supports streaming."""
    report = struct("observed_at", "report_id", "speed", "lat", "lon")
    return (
        flat_reports(positions)
        .groupBy("train_number")
        .agg(F.max(report).alias("report"))
        .select(
            "train_number",
            "report.report_id",
            "report.observed_at",
            "report.speed",
            speed_band("report.speed").alias("speed_band"),
            "report.lat",
            "report.lon",
        )
    )


def classify_train_movement(
    positions: DataFrame, hide_standing: bool = False
) -> DataFrame:
    """Return the reports that have coordinates, adding ``speed_band`` and ``is_moving``."""
    reports = (
        deduplicate_reports(positions, "observed_at", "speed", "lat", "lon")
        .filter(geo.has_coordinates())
        .withColumns(
            {
                "speed_band": speed_band("speed"),
                "is_moving": coalesce_to_zero("speed") > 0,
            }
        )
    )
    return reports.filter("is_moving") if hide_standing else reports


def compute_trip_stats(positions: DataFrame) -> DataFrame:
    """Compute each journey's distance travelled, maximum speed and longest reporting gap.

    The same merge aggregates reports by hour and then by journey, so a long trace is never sorted
    in a single partition.
    """
    point = when(geo.is_located(), geo.point())
    reports = (
        deduplicate_reports(
            positions, "departure_date", "observed_at", "speed", "lat", "lon"
        )
        .filter(col("departure_date").isNotNull())
        .select(
            *JOURNEY_KEY,
            "report_id",
            time_slot("observed_at", SECONDS_PER_HOUR).alias("hour"),
            lit(1).alias("reports"),
            point.isNotNull().cast("int").alias("located_reports"),
            col("observed_at").alias("first_seen"),
            col("observed_at").alias("last_seen"),
            col("speed").alias("max_speed"),
            lit(None).cast("double").alias("longest_gap_seconds"),
            lit(0.0).alias("distance_km"),
            point.alias("first_point"),
            point.alias("last_point"),
        )
    )
    hourly_segments = _merge_trace_segments(
        reports, [*JOURNEY_KEY, "hour"], ["first_seen", "report_id"]
    )
    return _merge_trace_segments(hourly_segments, list(JOURNEY_KEY), ["hour"]).drop(
        "first_point", "last_point"
    )


def _merge_trace_segments(
    segments: DataFrame, key: list[str], order_by: list[str]
) -> DataFrame:
    """Merge trace segments per key, including the time gaps and distances between segments."""
    window = Window.partitionBy(key).orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    linked_segments = segments.withColumns(
        {
            "gap": seconds_between(lag("last_seen").over(window), "first_seen"),
            "came_from": last("last_point", ignorenulls=True).over(preceding_window),
            "turn": when(col("located_reports") > 0, row_number().over(window)),
        }
    )
    gap_km = coalesce_to_zero(geo.distance_km("came_from", "first_point"))
    return linked_segments.groupBy(key).agg(
        F.sum("reports").alias("reports"),
        F.sum("located_reports").alias("located_reports"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("max_speed").alias("max_speed"),
        F.max(greatest("longest_gap_seconds", "gap")).alias("longest_gap_seconds"),
        F.sum(col("distance_km") + gap_km).alias("distance_km"),
        min_by("first_point", "turn").alias("first_point"),
        max_by("last_point", "turn").alias("last_point"),
    )


def find_nearest_stations(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest station, in any country, for each report with a valid location."""
    reports = deduplicate_reports(positions, "lat", "lon").filter(geo.is_located())
    sites = stations.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    return with_nearest_site(
        reports, sites.filter(geo.is_located()), "station_code"
    ).drop("lat", "lon")


def join_delay_as_of_report(positions: DataFrame, journeys: DataFrame) -> DataFrame:
    """As-of join each report to its journey's polls to add the last known station and delay."""
    last_measured_index = col("reached")
    polls = (
        journeys.withColumn(
            "reached",
            timetable.last_measured_index(timetable.measured_delays("timetable_rows")),
        )
        .select(
            *JOURNEY_KEY,
            "fetched_at",
            get("timetable_rows.station_code", last_measured_index).alias(
                "last_station"
            ),
            get("timetable_rows.difference_minutes", last_measured_index).alias(
                "delay_minutes"
            ),
        )
        .distinct()
    )
    reports = deduplicate_reports(positions, "departure_date", "observed_at")
    joined = asof_join(reports, polls, JOURNEY_KEY, "observed_at", "fetched_at")
    return joined.drop("departure_date")


def detect_standstills(
    positions: DataFrame,
    min_seconds: int = MIN_STANDSTILL_SECONDS,
    max_gap_seconds: int = TRACKING_GAP_SECONDS,
) -> DataFrame:
    """Find runs of zero-speed reports lasting at least ``min_seconds``, and where each began."""
    reports = deduplicate_reports(
        positions, "departure_date", "observed_at", "speed", "lat", "lon"
    )
    runs = find_runs(
        reports.filter(col("departure_date").isNotNull() & col("speed").isNotNull()),
        JOURNEY_KEY,
        order=["observed_at", "report_id", "lat", "lon"],
        state=col("speed") == 0,
        max_gap_seconds=max_gap_seconds,
    )
    meets_min_duration = col("ended_at") >= add_seconds(
        "first.observed_at", min_seconds
    )
    return runs.filter(col("state") & meets_min_duration).select(
        col("first.report_id").alias("first_report_id"),
        *JOURNEY_KEY,
        col("first.observed_at").alias("started_at"),
        "ended_at",
        col("row_count").alias("reports"),
        "first.lat",
        "first.lon",
    )


def speed_windows(reports: DataFrame) -> DataFrame:
    """Aggregate train counts and speeds over sliding windows. Expects deduplicated reports."""
    band, speed = speed_band("speed"), col("speed")
    window = F.window(
        "observed_at",
        f"{SPEED_WINDOW_SECONDS} seconds",
        f"{SPEED_SLIDE_SECONDS} seconds",
    )
    return (
        reports.withColumn("window_start", window["start"])
        .groupBy("window_start")
        .agg(
            count("*").alias("reports"),
            count_distinct("train_number").alias("trains"),
            count_if(band == "slow").alias("slow_reports"),
            count_if(band == "medium").alias("medium_reports"),
            count_if(band == "fast").alias("fast_reports"),
            avg(when(speed > 0, speed)).alias("avg_moving_speed"),
        )
    )


def tracking_sessions(
    reports: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Group deduplicated reports into continuous tracking sessions for each train.

    ``existing_sessions`` must come from other reports. They are extended, and merged when a new
    report bridges the gap between two of them.
    """
    spans = aggregate_slot_spans(
        reports,
        ["train_number"],
        "observed_at",
        TRACKING_GAP_SECONDS,
        count("*").alias("reports"),
        F.max("speed").alias("max_speed"),
    ).drop("slot")
    if existing_sessions is not None:
        spans = existing_sessions.select(spans.columns).unionByName(spans)
    return (
        with_session(spans, ["train_number"], TRACKING_GAP_SECONDS)
        .groupBy("train_number", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
            F.max("max_speed").alias("max_speed"),
        )
        .drop("session")
    )


def join_polls_to_reports(
    polls: DataFrame, reports: DataFrame, tolerance_seconds: int = MATCH_SECONDS
) -> DataFrame:
    """Left join each poll to its train's reports within ``tolerance_seconds`` of the fetch time.

    The join key includes a time bucket. Each report is exploded into the two buckets that can hold
    a matching poll, which avoids comparing a train's polls with all of its reports.
    """
    slot_seconds = 2 * tolerance_seconds
    lower_bound = add_seconds("observed_at", -tolerance_seconds)
    upper_bound = add_seconds("observed_at", tolerance_seconds)
    slots = array(
        time_slot(lower_bound, slot_seconds), time_slot(upper_bound, slot_seconds)
    )
    bucketed_reports = reports.withColumnRenamed("train_number", "reporter").withColumn(
        "slot", explode(slots)
    )
    join_condition = (
        (col("train_number") == col("reporter"))
        & (time_slot("fetched_at", slot_seconds) == col("slot"))
        & col("fetched_at").between(lower_bound, upper_bound)
    )
    return polls.join(bucketed_reports, join_condition, "left").select(
        "departure_date",
        "train_number",
        "fetched_at",
        "report_id",
        "max_delay_minutes",
        "speed",
        "lat",
        "lon",
    )
