"""Test the core algorithms against brute-force references on random, key-skewed data."""

import math
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from stopclock import session
from stopclock.algorithms import components, ranking
from stopclock.algorithms.asof import asof_join
from stopclock.algorithms.intervals import find_runs, aggregate_slot_spans, with_session
from stopclock.algorithms.nearest import with_nearest_site
from stopclock.algorithms.pagerank import pagerank
from stopclock.algorithms.paths import shortest_paths
from tests import brute_force
from tests.builders import after, make_df
from tests.comparing import values

KEYS = ("hot", "hot", "hot", "cold", None)


@pytest.fixture
def dice() -> Random:
    return Random(7)


@pytest.mark.parametrize("banded", [False, True])
def test_ranks(dice, banded):
    rows = [
        (dice.choice(KEYS), number) for number in dice.sample(range(-500, 500), 300)
    ]
    bands = [floor(col("x") / 50)] if banded else []
    ranked_df = ranking.with_rank(
        make_df(rows, "key string, x int"), "rank", ["key"], ["x"], bands
    )
    assert set(values(ranked_df)) == {
        (*row, rank)
        for group in brute_force.group_by(rows, lambda row: row[0]).values()
        for rank, row in enumerate(sorted(group), start=1)
    }


def test_weighted_quantiles(dice):
    counts = [
        (number, dice.randint(1, 9)) for number in dice.sample(range(-90, 90), 60)
    ]
    bands = [floor(col("x") / 10)]
    cumulative_df = ranking.with_running_total(
        make_df(counts, "x int, n long"), [], ["x"], "n", bands
    )
    fractions = (0, 0.1, 0.5, 0.95, 1)
    quantile_exprs = [ranking.quantile("x", fraction) for fraction in fractions]
    ((*quantiles, lower_median),) = values(
        cumulative_df.agg(*quantile_exprs, ranking.lower_median("x"))
    )
    numbers = np.repeat(*zip(*counts))
    assert quantiles == pytest.approx(np.quantile(numbers, fractions))
    assert lower_median == np.quantile(numbers, 0.5, method="lower")


@pytest.mark.parametrize("max_age", [None, 1800])
def test_asof_join(dice, max_age):
    events = [
        (n, dice.choice([*KEYS, "new"]), 300 * dice.randint(-9, 300))
        for n in range(400)
    ]
    facts = [(dice.choice(KEYS), 300 * step) for step in dice.sample(range(300), 40)]
    joined_df = asof_join(
        make_df(
            [(n, key, after(t)) for n, key, t in events],
            "id int, key string, at timestamp",
        ),
        make_df(
            [(key, after(t), t) for key, t in facts],
            "key string, since timestamp, fact int",
        ),
        ["key"],
        "at",
        "since",
        max_age,
    )

    def get_latest_fact(key, time):
        candidates = [
            t
            for k, t in facts
            if key and k == key and 0 <= time - t <= (max_age or math.inf)
        ]
        return max(candidates, default=None)

    assert values(joined_df, "id", "fact") == [
        (n, get_latest_fact(key, time)) for n, key, time in events
    ]


@pytest.mark.parametrize("max_gap", [None, 600])
def test_runs_are_merged_across_hour_boundaries(dice, max_gap):
    rows, time, state, run_id = [], 0, None, 0
    for _ in range(400):
        step = dice.choice((60, 600, 600, 601, 9000))
        next_state = dice.choice([state] * 8 + [1, None])
        run_id += next_state != state or step > (max_gap or math.inf)
        time, state = time + step, next_state
        rows.append((after(time), state, run_id))
    events_df = make_df([(1, *row[:2]) for row in rows], "key int, at timestamp, x int")
    result_df = find_runs(events_df, ["key"], ["at"], col("x"), max_gap)

    runs = [list(run_rows) for _, run_rows in groupby(rows, lambda row: row[2])]
    next_starts = [run_rows[0][0] for run_rows in runs[1:]] + [None]
    assert values(
        result_df, "first.at", "ended_at", "state", "row_count", "followed_at"
    ) == [
        (run_rows[0][0], run_rows[-1][0], run_rows[0][1], len(run_rows), next_start)
        for run_rows, next_start in zip(runs, next_starts)
    ]


def test_session_ends_only_when_gap_exceeds_threshold(dice):
    times = np.cumsum(
        [dice.choice((0, 1, 599, 600, 600, 601)) for _ in range(200)]
    ).tolist()
    events_df = make_df([(1, after(time)) for time in times], "key int, at timestamp")
    spans_df = with_session(
        aggregate_slot_spans(events_df, ["key"], "at", 600), ["key"], 600
    )
    expected_starts = [
        times[0],
        *(later for earlier, later in pairwise(times) if later - earlier > 600),
    ]
    result_df = spans_df.groupBy("session").agg(F.min("started_at").alias("start"))
    assert values(result_df, "start") == [after(time) for time in expected_starts]


@pytest.fixture(params=["few tasks", "many tasks", "small chunks"])
def any_partitioning(spark, monkeypatch, request):
    settings = {
        "many tasks": {"spark.sql.adaptive.coalescePartitions.enabled": False},
        "small chunks": {"spark.sql.execution.arrow.maxRecordsPerBatch": 20},
    }.get(request.param, {})
    monkeypatch.setattr(components, "CHUNK_EDGES", 40)
    monkeypatch.setattr(components, "MIN_TASK_EDGES", 1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_connected_components(dice, any_partitioning):
    chain_edges = list(pairwise(dice.sample(range(100), 100)))
    star_edges = [(100, leaf) for leaf in range(101, 150)]
    random_edges = [tuple(dice.sample(range(200, 260), 2)) for _ in range(30)]
    edges = chain_edges + star_edges + random_edges * 2
    labels = values(components.connected_components(make_df(edges, "src int, dst int")))
    groups = brute_force.group_by(labels, lambda label: label[1]).values()
    actual = {frozenset(node for node, _ in group) for group in groups}
    assert actual == brute_force.connected_components(edges)
    assert len(labels) == len(dict(labels))


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(monkeypatch, setting, request):
    if request.param == "shuffled":
        monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 0)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)


def test_pagerank_with_dangling_nodes(dice, any_join):
    weights = {
        (dice.randrange(12), dice.randrange(16)): dice.randint(1, 9) for _ in range(40)
    }
    edges_df = make_df(
        [(*edge, n) for edge, n in weights.items()], "src int, dst int, weight long"
    )
    assert dict(values(pagerank(edges_df))) == pytest.approx(
        brute_force.pagerank(weights), abs=1e-12
    )


def test_shortest_paths_prefer_fewer_hops(dice, any_join):
    costs = {
        (dice.randrange(12), dice.randrange(14)): dice.randint(1, 3) for _ in range(36)
    }
    costs |= dict.fromkeys(pairwise(range(13, 22)), 1)
    edges_df = make_df(
        [(*edge, cost) for edge, cost in costs.items()], "src int, dst int, cost long"
    )
    assert values(shortest_paths(edges_df)) == brute_force.shortest_paths(costs)


def test_nearest_site_matches_brute_force_globally(dice):
    def sample_global_point():
        return dice.uniform(-90, 90), dice.uniform(-180, 180)

    def sample_clustered_point():
        return dice.gauss(60, 0.05), dice.gauss(25, 0.05)

    def to_unit_vector(coords):
        lat, lon = np.radians(coords)
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def find_nearest_site(coords):
        chords = [
            math.dist(to_unit_vector(coords), to_unit_vector(site)) for site in sites
        ]
        chord, site = min(chords), np.argmin(chords)
        return site, pytest.approx(2 * 6371 * math.asin(chord / 2), abs=1e-6)

    sites = [
        sampler()
        for sampler in [sample_global_point] * 20 + [sample_clustered_point] * 40
    ] + [(10.0, -179.9)]
    sites += sites[15:25]
    points = [
        sampler() for sampler in [sample_global_point, sample_clustered_point] * 150
    ]
    points += [(90.0, 180.0), (-90.0, -180.0), (10.0, 179.9), sites[22]]
    result_df = with_nearest_site(
        make_df(
            [(n, *coords) for n, coords in enumerate(points)],
            "id int, lat double, lon double",
        ),
        make_df(
            [(n, *coords) for n, coords in enumerate(sites)],
            "site int, lat double, lon double",
        ),
        "site",
    )
    expected = [(n, *find_nearest_site(coords)) for n, coords in enumerate(points)]
    assert values(result_df, "id", "site", "distance_km") == expected


def test_nearest_site_is_null_without_sites():
    points_df = make_df([(60.0, 25.0)], "lat double, lon double")
    result_df = with_nearest_site(
        points_df, make_df([], "site int, lat double, lon double"), "site"
    )
    assert values(result_df, "site", "distance_km") == [(None, None)]
