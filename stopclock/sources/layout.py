"""Warehouse table definitions, grouped by layer. Each table uses the same name in SQL."""

from stopclock import schemas
from stopclock.sources.warehouse import TableSpec

STAGED_FILES = TableSpec(
    "staging",
    "payloads",
    part="file_date",
    schema=schemas.STAGED_PAYLOADS,
    huge_rows=True,
)
LANDED_JOURNEYS = TableSpec(
    "staging", "landed_journeys", part="feed_date", file_format="json"
)

BRONZE_STOPS = TableSpec("bronze", "bronze_stops", part="file_date")
BRONZE_STATIONS = TableSpec("bronze", "bronze_stations")
CONVERTED_FILES = TableSpec(
    "bronze",
    "converted_files",
    part="file_date",
    monthly=True,
    schema=schemas.CONVERTED_FILES,
)
BRONZE_POLLED_STOPS = TableSpec("bronze", "bronze_polled_stops", part="departure_date")
BRONZE_STREAMED_STOPS = TableSpec(
    "bronze", "bronze_streamed_stops", part="file_date", batched=True
)

RAW_STATIONS = TableSpec("raw", "raw_dim_stations", schema=schemas.DIM_STATIONS)
RAW_DATES = TableSpec(
    "raw", "raw_dim_date", part="date_day", monthly=True, schema=schemas.DIM_DATE
)
RAW_TRAINS = TableSpec(
    "raw",
    "raw_dim_trains",
    part="departure_date",
    monthly=True,
    schema=schemas.DIM_TRAINS,
)
RAW_FACT = TableSpec(
    "raw",
    "raw_fact_train_stops",
    part="departure_date",
    schema=schemas.FACT_TRAIN_STOPS,
)

SILVER_FACT = TableSpec("silver", "fact_train_stops", part="departure_date")
MERGED_FACT = TableSpec("silver", "fact_merged_stops", part="departure_date")
DIM_CAUSE = TableSpec("silver", "dim_cause")
HEADER_HISTORY = TableSpec("silver", "train_header_history")

GOLD_STATIONS = TableSpec("gold", "gold_station_punctuality")
GOLD_DAILY = TableSpec("gold", "gold_daily_punctuality")
DAILY_DELAY_COUNTS = TableSpec(
    "gold", "daily_delay_counts", part="departure_date", monthly=True
)
GOLD_CAUSES = TableSpec("gold", "gold_delay_by_cause")
INCREMENTAL_DAILY = TableSpec(
    "gold",
    "gold_daily_incremental",
    part="departure_date",
    monthly=True,
    schema=schemas.INCREMENTAL_DAILY,
)
STREAMED_DAILY = TableSpec(
    "gold", "gold_daily_streamed", part="departure_date", monthly=True
)
STATION_DELAY_COUNTS = TableSpec("gold", "station_delay_counts", batched=True)
STATION_HISTORY = TableSpec("gold", "gold_station_history", part="batch_month")
STATION_SKETCHES = TableSpec("gold", "station_month_sketches")

LATEST_POSITIONS = TableSpec("live", "latest_positions", part="train_bucket")
JOURNEY_STATES = TableSpec("live", "journey_states", part="service_day")
DISRUPTION_BOARD = TableSpec("live", "disruption_board", part="service_day")
TRAFFIC_STATUS = TableSpec("live", "traffic_status", part="service_day")
ALERT_POLLS = TableSpec("live", "alert_polls", part="service_day", batched=True)
ALERTS = TableSpec("live", "disruption_alerts", part="service_day")
REPORTED_ARRIVALS = TableSpec(
    "live", "reported_arrivals", part="event_day", batched=True
)
STATION_HOURS = TableSpec("live", "station_hours", part="event_day", monthly=True)
SPEED_REPORTS = TableSpec("live", "speed_reports", part="event_day", batched=True)
SPEED_WINDOWS = TableSpec("live", "speed_windows", part="event_day", monthly=True)
TRACKED_REPORTS = TableSpec("live", "tracked_reports", part="event_day", batched=True)
TRACKING_SESSIONS_STAGING = TableSpec("live", "tracking_draft")
TRACKING_SESSIONS = TableSpec("live", "tracking_sessions", part="end_day")
DISRUPTED_POLLS = TableSpec("live", "disrupted_polls", part="event_day", batched=True)
POSITION_REPORTS = TableSpec("live", "position_reports", part="event_day", batched=True)
DISRUPTED_POSITIONS = TableSpec("live", "disrupted_positions", part="event_hour")
PUSHED_POSITIONS = TableSpec("live", "pushed_positions", part="event_day", batched=True)

FETCH_REPORT = TableSpec("audit", "fetch_report")
JOURNEY_FILE_REPORT = TableSpec("audit", "journey_file_report")
STATION_FILE_REPORT = TableSpec("audit", "station_file_report")
STREAMED_FILE_REPORT = TableSpec("audit", "streamed_file_report", batched=True)
UNREADABLE_MESSAGES = TableSpec("audit", "unreadable_messages", batched=True)
MISDATED_JOURNEYS = TableSpec("audit", "misdated_journeys")
REJECTED_STOPS = TableSpec(
    "audit", "rejected_stops", part="departure_date", monthly=True
)
QUALITY_GATE_VIOLATIONS = TableSpec(
    "audit", "gate_violations", part="departure_date", monthly=True
)
CHECK_RESULTS = TableSpec("audit", "check_results")

# The current snapshot of each undated feed, and the datasets that back the dashboard pages.
SNAPSHOTS = {
    feed: TableSpec("staging", f"snapshot_{feed}", file_format="json")
    for feed in schemas.SNAPSHOT_RECORDS
}
REPORTS = {
    dataset: TableSpec("reports", f"report_{dataset}")
    for dataset in (
        "daily",
        "weekday",
        "station_daily",
        "stations",
        "map",
        "best",
        "worst",
    )
}
LIVE_VIEWS = {
    view: TableSpec("reports", f"live_{view}", part="poll_slot")
    for view in ("board", "status", "markers", "routes", "failures")
}

ALL_TABLES = (
    *[spec for spec in globals().values() if isinstance(spec, TableSpec)],
    *SNAPSHOTS.values(),
    *REPORTS.values(),
    *LIVE_VIEWS.values(),
)
