"""Tests for SimHash fingerprints and the grid join, checked against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stopclock.llm import queries
from stopclock.llm.simhash import (
    find_near_duplicates,
    grid_masks,
    find_hamming_edges,
    popcount_point,
)
from tests.builders import evaluate, make_df
from tests.comparing import values
from tests.llm.corpus import (
    make_documents_df,
    get_component_ids,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bit_counts = [column.count("1") for column in zip(*hashes)]
    return sum(
        1 << bit
        for bit, count in enumerate(reversed(bit_counts))
        if 2 * count > len(hashes)
    )


def signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = get_component_ids(fingerprints, edges)
    result_df = queries.simhash_dedup(spark, sample_dir)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert values(result_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_handles_edge_case_rows():
    long_text = generate_text(1, 70_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "One TWO"),
        (3, "One TWO"),
        (None, "one\ttwo"),
        (4, "É"),
    ]
    rows += [
        (5, "é"),
        (6, long_text),
        (7, f"{long_text} more"),
        (8, "a b c d e"),
        (None, "alone"),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(
            make_documents_df(rows), "fingerprint", "node", "component_id"
        )
    )
    component_ids = [1, 1, 3, 3, 3, 4, 5, 6, 6, 8, None]
    expected = [
        (doc_id, signed(reference_simhash(text)), component_id, component_id == doc_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert sorted(values(result_df.drop("text_hash")), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(make_documents_df([])).isEmpty()


@pytest.mark.parametrize("max_distance, segment_bits", [(4, 2), (3, 8)])
def test_preserves_components_with_skewed_cells_and_chains(
    small_tiles, max_distance, segment_bits
):
    rng = random.Random(1)

    def flip_random_bits(number: int, num_bits: int) -> int:
        return signed(number ^ sum(1 << bit for bit in rng.sample(range(64), num_bits)))

    hub, chain = signed(rng.getrandbits(64)), [0]
    for _ in range(80):
        chain.append(
            flip_random_bits(
                chain[-1], rng.choice([max_distance] * 3 + [max_distance + 1])
            )
        )
    nodes = {
        -1,
        -(2**63),
        *chain,
        *(flip_random_bits(hub, rng.randint(1, 6)) for _ in range(250)),
    }

    edges = values(
        find_hamming_edges(make_df(zip(nodes), "node long"), max_distance, segment_bits)
    )
    reference_edges = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert get_component_ids(nodes, edges) == get_component_ids(nodes, reference_edges)


def test_point_distance_equals_manhattan_distance_of_segment_popcounts():
    rng = random.Random(2)
    fingerprints = [2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    points = evaluate(popcount_point("x", 4), map(signed, fingerprints), "long")
    popcounts = [
        [(fp >> shift & 15).bit_count() for shift in range(0, 64, 4)]
        for fp in fingerprints
    ]
    for a, b in combinations(range(len(fingerprints)), 2):
        manhattan = sum(abs(x - y) for x, y in zip(popcounts[a], popcounts[b]))
        assert (
            hamming_distance(points[a], points[b])
            == manhattan
            <= hamming_distance(fingerprints[a], fingerprints[b])
        )


@pytest.mark.parametrize("points, grids", [(10**3, 15), (10**7, 15), (10**9, 70)])
def test_any_four_axes_are_masked_out_by_at_least_one_grid(points, grids):
    masks = grid_masks(points, max_distance=4, segment_bits=2)
    assert len(masks) == grids
    for axes in combinations(range(32), 4):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert any(mask & changed_bits == 0 for mask in masks)
