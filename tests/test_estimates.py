"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
from datetime import date

import pytest

from stopclock.operators import estimates as operators
from stopclock.operators.stops import get_current_arrivals
from stopclock.queries import estimates
from tests import brute_force
from tests.builders import make_stop_events_df, arrival
from tests.comparing import collect_records, values


def test_quantile_rank_error_is_within_half_a_percent(spark, railway):
    data_dir, rows = railway
    served_arrivals = filter(brute_force.is_served, brute_force.get_arrivals(rows))
    scheduled_arrivals = [row for row in served_arrivals if row["scheduled_time"]]
    delays = {
        code: sorted(
            (row["actual_time"] - row["scheduled_time"]).total_seconds()
            for row in group
        )
        for code, group in brute_force.group_by(
            scheduled_arrivals, lambda row: row["station_code"]
        ).items()
        if len(group) >= 10
    }
    actual = values(estimates.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (code, len(station_delays)) for code, station_delays in delays.items()
    )
    for code, arrival_count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for fraction, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((fraction - 0.005) * arrival_count), 1)
            max_rank = min(
                math.ceil((fraction + 0.005) * arrival_count) + 1, arrival_count
            )
            assert delays[code][min_rank - 1] <= estimate <= delays[code][max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, railway):
    data_dir, rows = railway
    entries = [
        ((row["station_code"], period), brute_force.journey_of(row))
        for row in rows
        if None not in (row["departure_date"], row["station_code"], row["actual_time"])
        for period in ("all", f"{row['departure_date']:%Y-%m}")
    ]

    def approx_count(distinct_values: set):
        return pytest.approx(len(distinct_values), rel=0.05, abs=2)

    assert values(estimates.approx_distinct_journeys(spark, data_dir)) == [
        (
            *key,
            len(group),
            approx_count(set(group)),
            approx_count({train for _, (_, train) in group}),
        )
        for key, group in sorted(
            brute_force.group_by(entries, lambda entry: entry[0]).items()
        )
    ]


def test_monthly_sketches_merge_over_requested_range():
    rows = [
        arrival(train_number=number, departure_date=date(2024, month, 1))
        for month in (1, 2, 3, 4)
        for number in (0, month)
    ]
    sketches_df = operators.build_monthly_sketches(make_stop_events_df(*rows))
    result_df = operators.estimate_distinct_traffic(
        sketches_df, date(2024, 2, 1), date(2024, 3, 1)
    )
    assert values(result_df.drop("station_code")) == [
        ("2024-02", 2, 2, 2),
        ("2024-03", 2, 2, 2),
        ("all", 4, 4, 3),
    ]


def test_sampled_punctuality_approximates_population_value(spark, railway):
    data_dir, rows = railway
    commercial_arrivals = [
        row for row in brute_force.get_arrivals(rows) if row["commercial_stop"]
    ]
    arrivals_by_month = brute_force.group_by(
        commercial_arrivals, lambda row: row["departure_date"].replace(day=1)
    )
    actual = collect_records(estimates.sampled_punctuality(spark, data_dir))
    assert {row["stat_month"] for row in actual} == arrivals_by_month.keys()
    for row in actual:
        delays = [
            stop["difference_minutes"] for stop in arrivals_by_month[row["stat_month"]]
        ]
        on_time_pct = (
            100
            * sum(delay is not None and delay <= 3 for delay in delays)
            / len(delays)
        )
        journey_count = len(
            set(map(brute_force.journey_of, arrivals_by_month[row["stat_month"]]))
        )
        assert row["journey_count"] == journey_count
        assert (
            abs(row["sampled_journeys"] - journey_count / 10)
            <= 1.5 * math.sqrt(journey_count) + 1
        )
        assert abs(row["estimated_pct"] - on_time_pct) <= 250 / math.sqrt(
            row["sampled_journeys"]
        )


def test_sampling_selects_entire_journeys_regardless_of_row_order():
    rows = [
        arrival(code, delay, train_number=number, stop_seq=delay)
        for number in range(200)
        for code, delay in (("AAA", 0), ("BBB", 9))
    ]
    forward_result, reversed_result = (
        collect_records(
            operators.compute_sampled_punctuality(
                get_current_arrivals(make_stop_events_df(*ordered_rows))
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert forward_result[0]["estimated_pct"] == 50
