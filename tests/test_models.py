"""Tests the models on held-out dates against naive baselines."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from stopclock.models import (
    destination_delay,
    late_arrivals,
    missing_causes,
    station_clusters,
)
from stopclock.models.training import ModelStore
from stopclock.operators.stops import get_current_arrivals
from stopclock.queries import estimates
from stopclock.queries.inputs import FIRST_SCORED_DAY
from stopclock.schemas import STOP_KEY
from tests import brute_force
from tests.builders import (
    make_stop_events_df,
    arrival,
    make_cause,
    load,
    table,
    make_arrivals,
)
from tests.comparing import only, collect_records, values

EDGE_CASE_SPLIT_DATE = date(2024, 11, 20)


def test_late_arrival_model_meets_auc_threshold(spark, sample_dir):
    predictions = pd.DataFrame(
        collect_records(estimates.late_arrival_model(spark, sample_dir))
    )
    late_ranks = predictions.late_probability.rank()[predictions.is_late]
    auc = (late_ranks.mean() - (len(late_ranks) + 1) / 2) / (~predictions.is_late).sum()
    assert predictions.departure_date.min() == FIRST_SCORED_DAY
    assert auc >= 0.62


def test_late_arrival_model_scores_every_holdout_arrival(spark, odd_dir, odd_archive):
    predictions = values(
        estimates.late_arrival_model(spark, odd_dir, EDGE_CASE_SPLIT_DATE)
    )
    assert [row[:4] for row in predictions] == sorted(
        (row["train_number"], row["departure_date"], row["station_code"], delay > 3)
        for row in filter(brute_force.is_served, brute_force.get_arrivals(odd_archive))
        if (delay := row["difference_minutes"]) is not None
        and row["departure_date"] >= EDGE_CASE_SPLIT_DATE
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_late_arrival_model_has_no_target_leakage():
    outcomes = [("AAA", 9), ("BBB", 0)] * 5
    training_df = make_stop_events_df(
        *(arrival(*outcome, train_number=n) for n, outcome in enumerate(outcomes))
    )
    model = late_arrivals.fit(get_current_arrivals(training_df))

    def predict_probabilities(delay: int) -> dict[str, float]:
        holdout_rows = load(
            *(arrival(code, delay) for code in ("AAA", "BBB", "NEW")), train_number=99
        )
        predictions_df = late_arrivals.score(
            get_current_arrivals(make_stop_events_df(*holdout_rows)), model
        )
        return dict(values(predictions_df, "station_code", "late_probability"))

    probabilities = predict_probabilities(delay=0)
    assert probabilities["AAA"] > probabilities["NEW"] > probabilities["BBB"]
    assert predict_probabilities(delay=30) == probabilities


def test_destination_delay_mae_is_near_or_below_midway_baseline(spark, sample_dir):
    predictions = pd.DataFrame(
        collect_records(estimates.destination_delay_model(spark, sample_dir))
    )
    mae = (predictions.predicted_delay - predictions.final_delay).abs().mean()
    assert (
        mae <= 1.05 * (predictions.midway_delay - predictions.final_delay).abs().mean()
    )
    assert (predictions.predicted_delay != predictions.midway_delay).any()


def test_scores_every_holdout_journey_with_midway_and_final_delays(
    spark, odd_dir, odd_archive
):
    def get_plausible_delay(row: dict) -> int | None:
        minutes = row["difference_minutes"]
        is_plausible = (
            row["actual_time"] and minutes is not None and -60 <= minutes <= 600
        )
        return minutes if is_plausible else None

    expected = []
    for route in brute_force.get_routes(odd_archive):
        departure_date, train_number = brute_force.journey_of(route[0])
        first_half_delays = [
            get_plausible_delay(row)
            for row in route[: len(route) // 2]
            if get_plausible_delay(row) is not None
        ]
        if (
            departure_date >= EDGE_CASE_SPLIT_DATE
            and first_half_delays
            and get_plausible_delay(route[-1]) is not None
        ):
            expected.append(
                (
                    train_number,
                    departure_date,
                    first_half_delays[-1],
                    get_plausible_delay(route[-1]),
                )
            )
    predictions = values(
        estimates.destination_delay_model(spark, odd_dir, EDGE_CASE_SPLIT_DATE)
    )
    assert [row[:4] for row in predictions] == sorted(expected)
    assert all(math.isfinite(predicted) for *_, predicted in predictions)


def test_destination_delay_falls_back_to_midway_delay_without_model():
    journey_df = make_stop_events_df(
        *load(arrival("AAA", 2), arrival("BBB", 5), arrival("CCC", 7), arrival())
    )
    predictions_df = destination_delay.score(
        destination_delay.journeys_at_midpoint(journey_df), None
    )
    assert only(predictions_df)["predicted_delay"] == 5


@pytest.mark.parametrize("trains", [1, 5])
def test_models_handle_zero_variance_training_data(trains):
    journeys = [
        load(arrival("AAA", 2), arrival("BBB", 2), train_number=n)
        for n in range(trains)
    ]
    events_df = make_stop_events_df(*(row for journey in journeys for row in journey))
    midpoint_df = destination_delay.journeys_at_midpoint(events_df)
    arrivals_df = get_current_arrivals(events_df)
    delays_df = destination_delay.score(midpoint_df, destination_delay.fit(midpoint_df))
    assert values(delays_df, "predicted_delay") == pytest.approx([2] * trains, abs=0.1)
    probabilities_df = late_arrivals.score(arrivals_df, late_arrivals.fit(arrivals_df))
    assert set(values(probabilities_df, "late_probability")) == {0}


def test_cause_model_beats_majority_class_baseline(spark, sample_dir, sample_archive):
    training_counts = Counter(
        row["causes"][0]["category_code"]
        for row in sample_archive
        if row["causes"]
        and row["departure_date"]
        and row["departure_date"] < FIRST_SCORED_DAY
    )
    ((majority_class, _),) = training_counts.most_common(1)
    predictions = pd.DataFrame(
        collect_records(estimates.missing_cause_model(spark, sample_dir))
    )
    labelled = predictions.dropna(subset="known_category")
    accuracy = (labelled.predicted_category == labelled.known_category).mean()
    assert accuracy >= (labelled.known_category == majority_class).mean() + 0.05
    assert set(predictions.predicted_category) <= training_counts.keys() - {None}


def test_cause_model_predicts_valid_category_for_every_late_holdout_stop(
    spark, odd_dir, odd_archive
):
    def get_known_category(row: dict) -> str | None:
        return (
            row["causes"][0]["category_code"]
            if row["causes"] and row["causes"][0]
            else None
        )

    predictions = values(
        estimates.missing_cause_model(spark, odd_dir, EDGE_CASE_SPLIT_DATE)
    )
    assert [row[:5] for row in predictions] == sorted(
        (*(row[column] for column in STOP_KEY), get_known_category(row))
        for row in brute_force.get_stop_outcomes(odd_archive)
        if (row["difference_minutes"] or 0) > 3
        and row["departure_date"] >= EDGE_CASE_SPLIT_DATE
    )
    assert {predicted for *_, predicted in predictions} <= set("ABCDX")


@pytest.mark.parametrize("causes, expected", [([make_cause("A")], "A"), ([], None)])
def test_cause_model_handles_single_class_or_unlabelled_data(causes, expected):
    stops_df = get_current_arrivals(
        make_stop_events_df(*make_arrivals([5, 6], causes=causes))
    )
    late_stops_df = missing_causes.late_stops(stops_df, table("weather_readings", []))
    predictions_df = missing_causes.score(
        late_stops_df, missing_causes.fit(late_stops_df)
    )
    assert values(predictions_df, "predicted_category") == [expected] * 2


def test_station_clusters_have_low_within_cluster_variance(spark, sample_dir):
    clusters = pd.DataFrame(
        collect_records(estimates.station_delay_clusters(spark, sample_dir))
    )
    shares = clusters[["on_time_share", "minor_share", "major_share"]]
    within_cluster_sse = (
        ((shares - shares.groupby(clusters.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_identical_profiles_share_cluster_with_few_stations():
    delays = [-1, 0, 0, 0, 0, 1, 9, 9, 10, 30, None]
    rows = [
        *make_arrivals(delays),
        *make_arrivals(delays, "BBB"),
        arrival("FEW", stop_seq=1),
    ]
    profiles_df = station_clusters.delay_profiles(
        get_current_arrivals(make_stop_events_df(*rows))
    )
    assert values(station_clusters.cluster_stations(profiles_df)) == [
        ("AAA", 0.5, 0.3, 0.2, 0),
        ("BBB", 0.5, 0.3, 0.2, 0),
    ]


def test_model_store_loads_latest_complete_version(warehouse):
    def make_model(output_col: str) -> PipelineModel:
        return PipelineModel([VectorAssembler(outputCol=output_col)])

    store = ModelStore(warehouse, "example")
    assert store.load() is None
    store.save(make_model("first"))
    incomplete_version_dir = Path(warehouse.model_folder("example").path, "2")
    incomplete_version_dir.mkdir()
    store.save(None)
    assert store.load().stages[0].getOutputCol() == "first"
    store.save(make_model("second"))
    assert store.load().stages[0].getOutputCol() == "second"
