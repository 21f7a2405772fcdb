"""End-to-end CLI tests for the batch pipeline and its individual stages."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stopclock.cli import main
from stopclock.queries.catalog import QUERIES
from stopclock.sources import layout
from stopclock.sources.warehouse import Warehouse
from tests.builders import DAY, add_file, make_responses, day, make_journey_document
from tests.comparing import get_data_file_mtimes, values


@pytest.fixture(scope="module")
def service(tmp_path_factory) -> list[str]:
    """Return CLI options that replay two valid daily responses and a deliberately truncated one."""
    responses_dir = tmp_path_factory.mktemp("service")
    journeys = [make_journey_document(number, delay=number) for number in range(10)]
    add_file(
        responses_dir, "feed_responses", make_responses(DAY, 429, 200, body=journeys)
    )
    add_file(
        responses_dir,
        "feed_responses",
        make_responses(day(1), 200, body=[make_journey_document(on=day(1))]),
    )
    add_file(responses_dir, "feed_responses", make_responses(day(2), 200, body="[{"))
    return ["--recorded", str(responses_dir), "--as-of", str(day(3))]


@pytest.fixture(scope="module")
def loaded(spark, service, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    feed_dir = tmp_path_factory.mktemp("staging") / "1"
    feed_dir.mkdir()
    station_records = [
        {"stationShortCode": "BBB", "stationName": "Beeta", "countryCode": "FI"}
    ]
    (feed_dir / "stations.json").write_text(json.dumps(station_records))
    assert run("import", warehouse, str(feed_dir.parent)) == 0
    assert run("refresh", warehouse, *service, "--days-back", "3") == 0
    return warehouse


def run(command: str, warehouse: Warehouse, *options: str) -> int:
    return main([command, "--warehouse", warehouse.root, *options])


@pytest.fixture
def output_of(tmp_path):
    def run_and_read_output(
        command: str, warehouse: Warehouse, *options: str
    ) -> list[tuple]:
        assert (
            run(command, warehouse, *options, "--output", str(tmp_path / "output")) == 0
        )
        return sorted(
            tuple(row.values())
            for row in pq.read_table(tmp_path / "output").to_pylist()
        )

    return run_and_read_output


def test_refresh_populates_every_layer(loaded, output_of):
    assert dict(output_of("status", loaded)) == {
        "staged_files": 3,
        "raw_stops": 22,
        "raw_trains": 11,
        "silver_stops": 22,
        "gold_stations": 1,
        "gold_days": 2,
    }


def test_status_returns_null_counts_for_empty_warehouse(warehouse, output_of):
    assert [count for _, count in output_of("status", warehouse)] == [None] * 6


def test_sql_resolves_tables_and_views_by_name(loaded, output_of):
    statement = """
        SELECT dim_stations.station_name, day_name, punctuality_pct, count_if(is_late) AS late
        FROM fact_train_stops
        JOIN dim_date ON date_day = departure_date
        JOIN dim_trains USING (train_key)
        JOIN dim_stations USING (station_code)
        JOIN gold_station_punctuality USING (station_code)
        GROUP BY ALL
    """
    actual = output_of("sql", loaded, statement)
    assert actual == [("Beeta", "Friday", 36.4, 6), ("Beeta", "Saturday", 36.4, 1)]


def test_reports_apply_min_stops_threshold(loaded, output_of):
    totals = {
        name: metrics
        for name, *metrics in output_of("reports", loaded, "--min-stops", "11")
    }
    assert totals["daily"] == [2, 11, 4]
    assert totals["best"] == totals["worst"] == totals["stations"] == [1, 11, 4]
    assert totals["map"] == [0, 0, 0]


def test_catalog_queries_read_exported_bronze(spark, loaded, tmp_path):
    assert run("export", loaded, str(tmp_path)) == 0
    result_df = QUERIES["route_punctuality"](spark, str(tmp_path))
    assert values(result_df, "origin", "destination", "arrived") == [("AAA", "BBB", 11)]


def test_quality_checks_fail_until_corrupted_stage_is_rerun(loaded, service):
    daily_table = loaded[layout.GOLD_DAILY]
    valid_rows = values(daily_table.read())
    daily_table.replace(
        loaded.spark.createDataFrame(valid_rows * 2, daily_table.read().schema)
    )
    assert run("refresh", loaded, *service, "--only", "checks") == 1
    assert run("refresh", loaded, *service, "--start-at", "gold") == 0
    assert values(daily_table.read()) == valid_rows


def test_recent_only_refresh_without_new_data_does_not_rewrite_layers(loaded, service):
    def get_layer_mtimes() -> list:
        return [
            get_data_file_mtimes(f"{loaded.root}/{layer}")
            for layer in ("bronze", "raw", "silver", "gold")
        ]

    initial_mtimes = get_layer_mtimes()
    assert run("refresh", loaded, *service, "--days-back", "2", "--recent-only") == 0
    assert get_layer_mtimes() == initial_mtimes


def test_refresh_fails_on_source_outage(warehouse, service):
    outage_options = [*service[:-1], str(day(100))]
    assert run("refresh", warehouse, *outage_options) == 1
    assert values(warehouse[layout.CHECK_RESULTS].read(), "passed") == [True] * 27


def test_polling_commands_fail_on_failed_responses(warehouse, service, caplog):
    assert run("live", warehouse, *service[:-1], str(DAY)) == 1
    assert "'positions': 1" in caplog.text and "'today'" not in caplog.text
    assert run("snapshots", warehouse, *service) == 1


def test_star_schema_stage_is_skipped_without_bronze(warehouse, service):
    assert run("refresh", warehouse, *service, "--only", "star") == 0
    assert warehouse[layout.RAW_FACT].read().isEmpty()


def test_failed_stage_aborts_pipeline(warehouse, service, caplog):
    assert run("refresh", warehouse, *service, "--start-at", "silver") == 1
    assert "nothing is stored" in caplog.text
    assert not warehouse[layout.GOLD_DAILY].exists()


def test_refetch_converts_only_requested_day(warehouse, service):
    assert run("refetch", warehouse, *service, "--day", str(day(1))) == 0
    assert warehouse[layout.BRONZE_STOPS].days() == [day(1)]


def test_backfill_fails_when_days_are_missing(warehouse, service):
    assert run("backfill", warehouse, *service, "--first-day", str(day(-1))) == 1
    assert run("backfill", warehouse, *service, "--first-day", str(DAY)) == 0


def test_query_accepts_only_declared_options(warehouse, odd_dir, output_of):
    query_args = ("disruption_status", "--data", odd_dir, "--set")
    rows = output_of("query", warehouse, *query_args, "service_date", "1999-01-01")
    assert rows == [("1999-01-01", 0, 0, 0, "unknown")]
    with pytest.raises(SystemExit, match="there are .'service_date'."):
        run("query", warehouse, *query_args, "day", "1999-01-01")


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "gold table of punctuality and delay per station" in capsys.readouterr().out


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(QUERIES)
