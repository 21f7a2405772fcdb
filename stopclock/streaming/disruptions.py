"""Streaming jobs over journey polls: the disruption board, alerts and disrupted train positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, struct
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    parse_date,
    time_slot,
)
from stopclock.operators import disruptions, positions
from stopclock.operators.causes import CauseNames
from stopclock.operators.polls import get_latest_polls, filter_by_service_date
from stopclock.schemas import JOURNEY_KEY
from stopclock.session import checkpoint, run_concurrently
from stopclock.sources import layout
from stopclock.sources.warehouse import Warehouse, get_partition_values
from stopclock.streaming.batches import FIVE_MINUTE_SLOTS, caching, start

_POLL_KEY = (*JOURNEY_KEY, "fetched_at")


def maintain_board(
    warehouse: Warehouse,
    journeys: DataFrame,
    cause_names: CauseNames,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each journey's latest state, and the board and traffic status of its service date.

    A train is removed from the board once a poll shows it has arrived. A date with an empty board
    has status 'ok'.
    """
    state_table = warehouse[layout.JOURNEY_STATES]
    board_table = warehouse[layout.DISRUPTION_BOARD]
    status_table = warehouse[layout.TRAFFIC_STATUS]

    @caching
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = get_partition_values(batch_df, "service_day")
        all_states = (
            state_table.read(days).unionByName(batch_df)
            if state_table.exists()
            else batch_df
        )
        latest_states = state_table.replace_parts(
            get_latest_polls(all_states), days
        ).read(days)
        board_entries = disruptions.get_disrupted_journeys(latest_states, cause_names)
        traffic_status = _with_service_day(disruptions.traffic_status(latest_states))
        run_concurrently(
            batch_df.sparkSession,
            lambda: board_table.replace_parts(board_entries, days),
            lambda: status_table.replace_parts(traffic_status, days),
        )

    return start(
        warehouse,
        "board",
        _with_service_day(_get_poll_states(journeys)),
        apply_batch,
        trigger_interval,
    )


def maintain_alerts(
    warehouse: Warehouse, journeys: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the alert table.

    A late poll can change when an alert opens and therefore when it closes. Polls that can open or
    close an alert are logged, and alerts are recomputed for the affected dates.
    """
    poll_log = warehouse[layout.ALERT_POLLS]
    alert_table = warehouse[layout.ALERTS]

    @caching
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = get_partition_values(batch_df, "service_day")
        polls = poll_log.write_batch(batch_df, batch_id).read(days)
        alert_table.replace_parts(
            _with_service_day(disruptions.disruption_alerts(polls)), days
        )

    alert_polls = (
        _get_poll_states(journeys)
        .filter(disruptions.is_disrupted() | col("has_finished"))
        .select(*_POLL_KEY, "is_running", "has_finished", "max_delay_minutes")
    )
    return start(
        warehouse,
        "alerts",
        _with_service_day(alert_polls),
        apply_batch,
        trigger_interval,
    )


def locate_disrupted_trains(
    warehouse: Warehouse,
    journeys: DataFrame,
    reports: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each disrupted poll to its train's position reports from around the same time.

    Spark's stream-stream outer join requires a watermark, which drops late rows. Both sides are
    logged instead, so a poll stays unmatched until a report for it arrives, however late. Each
    micro-batch recomputes only the polls for the affected trains and time slots.
    """
    poll_log = warehouse[layout.DISRUPTED_POLLS]
    report_log = warehouse[layout.POSITION_REPORTS]
    match_table = warehouse[layout.DISRUPTED_POSITIONS]
    event_time = coalesce("poll.fetched_at", "report.observed_at")
    match_bounds = [
        add_seconds(event_time, sign * positions.MATCH_SECONDS) for sign in (-1, 1)
    ]
    match_slots = explode(
        array([time_slot(bound, FIVE_MINUTE_SLOTS.seconds) for bound in match_bounds])
    )
    train_number = coalesce("poll.train_number", "report.train_number")
    hour = time_slot("fetched_at", SECONDS_PER_HOUR)

    @caching
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_polls = _select_join_side(batch_df, "poll", "fetched_at")
        new_reports = _select_join_side(batch_df, "report", "observed_at")
        run_concurrently(
            batch_df.sparkSession,
            lambda: FIVE_MINUTE_SLOTS.log_unseen(
                poll_log, new_polls, batch_id, _POLL_KEY
            ),
            lambda: FIVE_MINUTE_SLOTS.log_unseen(
                report_log, new_reports, batch_id, ["report_id"]
            ),
        )
        affected_keys = batch_df.select(
            train_number.alias("train_number"), match_slots.alias("slot")
        ).distinct()
        candidate_polls = FIVE_MINUTE_SLOTS.read(
            poll_log, get_partition_values(affected_keys, "slot")
        )
        polls = checkpoint(
            candidate_polls.join(affected_keys, affected_keys.columns, "left_semi")
        )
        report_slots = {
            slot + offset
            for slot in get_partition_values(polls, "slot")
            for offset in (-1, 0, 1)
        }
        candidate_reports = FIVE_MINUTE_SLOTS.read(report_log, report_slots)
        joined_df = positions.join_polls_to_reports(
            polls.drop("slot"), candidate_reports
        )
        match_table.upsert(
            joined_df.withColumn("event_hour", hour),
            get_partition_values(polls, hour),
            polls.select(*_POLL_KEY),
        )

    poll_struct = struct(*_POLL_KEY, "max_delay_minutes").alias("poll")
    report_struct = struct(
        "report_id", "train_number", "observed_at", "speed", "lat", "lon"
    )
    poll_stream = (
        _get_poll_states(journeys)
        .filter(disruptions.is_disrupted())
        .select(poll_struct)
    )
    report_stream = positions.flat_reports(reports).select(
        report_struct.alias("report")
    )
    combined_stream = poll_stream.unionByName(report_stream, allowMissingColumns=True)
    return start(
        warehouse, "disrupted_positions", combined_stream, apply_batch, trigger_interval
    )


def _get_poll_states(journeys: DataFrame) -> DataFrame:
    return disruptions.derive_poll_states(filter_by_service_date(journeys, None))


def _with_service_day(df: DataFrame) -> DataFrame:
    """Add the ``service_day`` partition column. Invalid dates go to the null partition."""
    return df.withColumn("service_day", parse_date("departure_date"))


def _select_join_side(batch_df: DataFrame, side: str, time_col: str) -> DataFrame:
    return FIVE_MINUTE_SLOTS.stamp(
        batch_df.filter(col(side).isNotNull()).select(f"{side}.*"), time_col
    )
