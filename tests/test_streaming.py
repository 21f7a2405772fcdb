"""Tests that streams match batch results regardless of micro-batching, input order and restarts."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from stopclock.cli import main
from stopclock.queries import sql, streams
from stopclock.sources import layout
from stopclock.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    add_file,
    after,
    ahead,
    utc_time,
    day,
    make_journey_document,
    passed,
    make_poll,
    make_position_report,
)
from tests.comparing import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_records,
    run_sql,
    values,
)

STREAMS = [name for name in sql.names() if hasattr(streams, name)]
STREAMED_TABLES = (
    "stop_events",
    "journeys",
    "train_positions",
    "staged_files",
    "push_messages",
)
MIDNIGHT = 12 * 3600


def run_in_instalments(spark, name: str, tables: dict, folder: Path) -> list[dict]:
    """Run a stream on two out-of-order micro-batches, restarting it after the second fails."""
    query = getattr(streams, name)
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    for table, rows in tables.items():
        add_file(folder, table, rows[::2] if table in STREAMED_TABLES else rows)
    query(spark, str(folder), warehouse)
    for table in STREAMED_TABLES:
        add_file(folder, table, tables[table][1::2])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        query(spark, str(folder), warehouse)
    return collect_records(query(spark, str(folder), warehouse))


@pytest.fixture(scope="module")
def interrupted_runs(spark, odd_rows, tmp_path_factory):
    """Return a future per stream, failing its second micro-batch once between write and commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_query_ids = set()

    def foreach_batch_failing_once(writer, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if batch_id == 1 and query_id not in failed_query_ids:
                failed_query_ids.add(query_id)
                raise InterruptedError

        return original_foreach_batch(writer, apply_then_fail)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_failing_once)
        folders = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
        return {
            name: pool.submit(run_in_instalments, spark, name, odd_rows, folder)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(interrupted_runs, odd_dir, name):
    assert_same_rows(
        interrupted_runs[name].result(), run_sql(sql.statement(name), odd_dir)
    )


def test_arrived_train_is_removed_from_disruptions(spark, warehouse, tmp_path):
    add_file(tmp_path, "cause_categories", [])
    add_file(tmp_path, "cause_details", [])
    add_file(tmp_path, "journeys", [make_poll(passed("AAA", 15), ahead("BBB"))])
    disruptions_df = streams.stream_disruptions(spark, str(tmp_path), warehouse)
    assert values(disruptions_df, "status") == ["warning"]

    add_file(
        tmp_path,
        "journeys",
        [make_poll(passed("AAA", 15), passed("BBB"), fetched_at=after(60))],
    )
    assert streams.stream_disruptions(spark, str(tmp_path), warehouse).isEmpty()
    assert values(warehouse[layout.TRAFFIC_STATUS].read(), "status") == ["ok"]


def test_late_report_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    def ingest_and_get_sessions(*reports: dict) -> list[tuple]:
        add_file(tmp_path, "train_positions", reports)
        sessions_df = streams.stream_tracking_sessions(spark, str(tmp_path), warehouse)
        return values(sessions_df, "started_at", "reports")

    initial_sessions = ingest_and_get_sessions(
        make_position_report(1, MIDNIGHT - 600), make_position_report(2, MIDNIGHT + 600)
    )
    assert initial_sessions == [(utc_time("23:50"), 1), (utc_time("00:10", day(1)), 1)]
    assert ingest_and_get_sessions(
        make_position_report(3, MIDNIGHT), make_position_report(1, MIDNIGHT - 600)
    ) == [(utc_time("23:50"), 3)]


def test_report_after_midnight_matches_previous_day_poll(spark, warehouse, tmp_path):
    def ingest_and_get_matches(report: dict) -> list:
        add_file(tmp_path, "train_positions", [report])
        positions_df = streams.stream_disrupted_positions(
            spark, str(tmp_path), warehouse
        )
        return values(positions_df, "report_id")

    add_file(
        tmp_path,
        "journeys",
        [make_poll(passed("AAA", 10), ahead("BBB"), fetched_at=utc_time("23:59"))],
    )
    assert ingest_and_get_matches(make_position_report(1, MIDNIGHT + 61)) == [None]
    assert ingest_and_get_matches(make_position_report(2, MIDNIGHT + 60)) == [2]


@pytest.mark.parametrize(
    "query, spec",
    [
        (streams.stream_latest_positions, layout.LATEST_POSITIONS),
        (streams.stream_tracking_sessions, layout.TRACKING_SESSIONS),
        (streams.stream_speed_windows, layout.SPEED_WINDOWS),
        (streams.stream_disrupted_positions, layout.DISRUPTED_POSITIONS),
    ],
)
def test_late_report_rewrites_single_partition(spark, warehouse, tmp_path, query, spec):
    time_offsets = dict(enumerate([0, 7200, 86_400, 40 * 86_400], start=1))
    delayed_timetable = (passed("AAA", 10), ahead("BBB"))
    add_file(
        tmp_path,
        "journeys",
        [
            make_poll(*delayed_timetable, fetched_at=after(t))
            for t in time_offsets.values()
        ],
    )
    add_file(
        tmp_path,
        "train_positions",
        [make_position_report(n, t, train_number=n) for n, t in time_offsets.items()],
    )
    query(spark, str(tmp_path), warehouse)
    files_before = get_data_file_mtimes(warehouse[spec].path)

    add_file(tmp_path, "train_positions", [make_position_report(9, 60)])
    query(spark, str(tmp_path), warehouse)
    rewritten_files = (
        files_before.keys() - get_data_file_mtimes(warehouse[spec].path).keys()
    )
    assert len(rewritten_files) == 1 < len(files_before)


def test_staged_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "staging" / "1"
    feed_dir.mkdir(parents=True)
    # The second payload is deliberately truncated JSON.
    for offset, payload in enumerate(
        [json.dumps([make_journey_document()], indent=2), "[{"]
    ):
        (feed_dir / f"trains_{day(offset)}.json").write_text(payload)
        assert main(["watch", "--warehouse", warehouse.root, str(feed_dir.parent)]) == 0
    assert values(warehouse[layout.BRONZE_STREAMED_STOPS].read(), "file_date") == [
        DAY,
        DAY,
    ]
    file_statuses = values(
        warehouse[layout.STREAMED_FILE_REPORT].read(), "file_date", "status"
    )
    assert file_statuses == [(DAY, "converted"), (day(1), "rejected")]
