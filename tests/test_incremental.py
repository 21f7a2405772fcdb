"""Test that incremental jobs rewrite only affected partitions and recover from interruption."""

import pytest
from stopclock.plans import incremental
from stopclock.sources import layout
from stopclock.sources.warehouse import JobCheckpoint
from tests.builders import DAY, make_stop_events_df, utc_time, day, make_arrivals
from tests.comparing import get_data_file_mtimes, values

MARCH = DAY.replace(day=1)
APRIL = DAY.replace(month=4, day=1)
UNTOUCHED_DAY = day(-15)

INITIAL_LOADS = [
    *make_arrivals([0] * 9 + [60]),
    *make_arrivals([0], "BBB", departure_date=UNTOUCHED_DAY),
    *make_arrivals([0], "CCC", departure_date=day(-1)),
]
APRIL_INGESTION = {"ingested_at": utc_time("03:00", APRIL)}
CORRECTIONS = [
    INITIAL_LOADS[0]
    | APRIL_INGESTION
    | {"actual_time": None, "difference_minutes": 30},
    INITIAL_LOADS[9] | APRIL_INGESTION | {"difference_minutes": 2},
    INITIAL_LOADS[11] | APRIL_INGESTION | {"commercial_stop": False},
]


@pytest.fixture
def apply_corrections(warehouse, monkeypatch):
    """Run a job on the initial loads, then on the corrections, failing once before checkpointing."""

    def fail_checkpoint(checkpoint: JobCheckpoint, point: int, note: int) -> None:
        raise InterruptedError

    def run_with_recovery(job, unaffected_partition: str):
        partition_path = f"{job(warehouse, make_stop_events_df(*INITIAL_LOADS)).path}/{unaffected_partition}"
        initial_mtimes = get_data_file_mtimes(partition_path)
        all_events_df = make_stop_events_df(*INITIAL_LOADS, *CORRECTIONS)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(JobCheckpoint, "advance", fail_checkpoint)
            job(warehouse, all_events_df)
        target_table = job(warehouse, all_events_df)
        assert get_data_file_mtimes(partition_path) == initial_mtimes != {}

        final_mtimes = get_data_file_mtimes(warehouse.root)
        job(warehouse, all_events_df)
        assert get_data_file_mtimes(warehouse.root) == final_mtimes
        return target_table.read()

    return run_with_recovery


def test_fact_upsert_applies_corrections_but_ignores_later_forecasts(apply_corrections):
    fact_df = apply_corrections(
        incremental.upsert_fact, f"departure_date={UNTOUCHED_DAY}"
    )
    reloaded_df = fact_df.filter("station_code = 'AAA' AND train_number IN (0, 9)")
    assert values(
        reloaded_df, "train_number", "difference_minutes", "first_batch", "updates"
    ) == [
        (0, 0, MARCH, 0),
        (9, 2, MARCH, 1),
    ]
    assert fact_df.count() == len(INITIAL_LOADS)


def test_daily_gold_drops_dates_with_no_remaining_arrivals(apply_corrections):
    unaffected_partition = (
        f"{layout.INCREMENTAL_DAILY.part_folder}={UNTOUCHED_DAY.replace(day=1)}"
    )
    daily_df = apply_corrections(incremental.refresh_daily_gold, unaffected_partition)
    assert values(daily_df, "departure_date", "punctuality_pct", "previous_pct") == [
        (UNTOUCHED_DAY, 100, None),
        (DAY, 100, 90),
    ]


def test_station_metrics_retract_superseded_values(apply_corrections):
    history_df = apply_corrections(
        incremental.refresh_station_gold, f"batch_month={MARCH}"
    )
    assert values(
        history_df, "batch_month", "stop_count", "punctuality_pct", "max_delay_minutes"
    ) == [
        (MARCH, 10, 90, 60),
        (APRIL, 10, 100, 2),
    ]
