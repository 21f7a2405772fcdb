"""Tests the query plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from stopclock import session
from stopclock.operators import gold, journeys, stops
from stopclock.queries.catalog import QUERIES
from stopclock.sources.inputs import read_table
from tests.builders import make_stop_events_df, arrival, day, make_df
from tests.comparing import values


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_pushes_down_arrival_filters_and_prunes_columns(spark, odd_dir, plan_of):
    arrivals_df = stops.get_current_arrivals(read_table(spark, odd_dir, "stop_events"))
    plan = plan_of(gold.compute_daily_punctuality(arrivals_df))
    (pushed_filters,), (read_schema,) = re.findall("PushedFilters.*", plan), re.findall(
        "ReadSchema.*", plan
    )
    assert (
        "EqualTo(stop_type,ARRIVAL)" in pushed_filters
        and "IsNotNull(actual_time)" in pushed_filters
    )
    assert "causes" not in read_schema and "scheduled_time" not in read_schema


def test_scan_prunes_nested_timetable_fields(spark, odd_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema.*", plan_of(QUERIES["disruption_status"](spark, odd_dir))
    )
    assert (
        "timetable_rows:array<struct<actual_time:string,difference_minutes:int>>"
        in read_schema
    )


@pytest.mark.parametrize("operator", [stops.current_stops, journeys.journey_rows])
def test_partial_deduplication_runs_before_first_shuffle(
    spark, odd_dir, plan_of, operator
):
    plan = plan_of(operator(read_table(spark, odd_dir, "stop_events")), "simple")
    pre_shuffle_plan = plan.rsplit("Exchange", 1)[1]
    assert "partial" in pre_shuffle_plan.lower()


def test_route_delay_profile_scans_input_once(spark, odd_dir, plan_of):
    profile_df = QUERIES["route_delay_profile"](spark, odd_dir)
    profile_df.collect()
    final_plan = plan_of(profile_df, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "station_map",
        "route_stops",
        "live_positions",
        "position_delay_asof",
        "route_delay_profile",
        "weather_punctuality",
        "delay_histogram",
        "orphan_stations",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("size, is_broadcast", [(2, True), (3, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    monkeypatch, plan_of, size, is_broadcast
):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 2)
    lookup_df = session.prepare_lookup_for_join(
        make_df([(number,) for number in range(size)], "number long")
    )
    joined_df = make_stop_events_df(arrival()).join(
        lookup_df, col("train_number") == col("number")
    )
    assert ("strategy=broadcast" in plan_of(joined_df, "extended")) == is_broadcast
