"""Brute-force reference implementations, over lists of dicts, for results SQL cannot express."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise, product

import numpy as np


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def journey_of(row: dict) -> tuple:
    return row["departure_date"], row["train_number"]


def get_stop_outcomes(archive: list[dict]) -> list[dict]:
    """Return the latest row with an actual time per journey, station and stop type."""

    def recency_key(row: dict) -> tuple:
        return row["ingested_at"], row["stop_seq"] is not None, row["stop_seq"] or 0

    measured_rows = [row for row in archive if row["actual_time"]]
    rows_by_stop = group_by(
        measured_rows,
        lambda row: (*journey_of(row), row["station_code"], row["stop_type"]),
    )
    return [
        max(rows, key=recency_key)
        for key, rows in rows_by_stop.items()
        if None not in key
    ]


def get_arrivals(archive: list[dict]) -> list[dict]:
    return [row for row in get_stop_outcomes(archive) if row["stop_type"] == "ARRIVAL"]


def is_served(row: dict) -> bool:
    return row["commercial_stop"] is True and row["cancelled"] is False


def get_routes(archive: list[dict]) -> list[list[dict]]:
    """Return the stops from each journey's latest load, ordered by stop sequence."""
    routes = []
    for (day, _), rows in group_by(archive, journey_of).items():
        latest_ingested_at = max(row["ingested_at"] for row in rows)
        stops_by_seq = {
            row["stop_seq"]: row
            for row in rows
            if row["ingested_at"] == latest_ingested_at
            and None not in (row["stop_seq"], row["station_code"])
        }
        if day and stops_by_seq:
            routes.append([stops_by_seq[stop_seq] for stop_seq in sorted(stops_by_seq)])
    return routes


def get_route_links(archive: list[dict]) -> list[tuple[dict, dict]]:
    """Return consecutive (departure, arrival) pairs between different stations."""
    return [
        (start, end)
        for route in get_routes(archive)
        for start, end in pairwise(route)
        if (start["stop_type"], end["stop_type"]) == ("DEPARTURE", "ARRIVAL")
        and start["station_code"] != end["station_code"]
    ]


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def pagerank(weights: dict[tuple, float], damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0.0) for src in nodes] for dst in nodes]
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores))


def shortest_paths(costs: dict[tuple, int]) -> list[tuple]:
    """Return all-pairs shortest paths as (src, dst, cost, hops), using Floyd-Warshall."""
    nodes = sorted({node for edge in costs for node in edge})
    best = {edge: (cost, 1) for edge, cost in costs.items()}
    for via, src, dst in product(nodes, repeat=3):
        if (src, via) in best and (via, dst) in best:
            candidate = tuple(map(sum, zip(best[src, via], best[via, dst])))
            best[src, dst] = min(best.get((src, dst), candidate), candidate)
    return sorted((src, dst, *path) for (src, dst), path in best.items() if src != dst)
