"""Tests for spherical-cap filters and near-duplicate clusters against a brute-force reference."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from stopclock.llm import queries
from stopclock.llm.embedding_dedup import FilterPlan, find_near_duplicate_vectors
from stopclock.llm.product_codes import ProductCode, l2_normalize
from tests.builders import make_df
from tests.comparing import values
from tests.llm.corpus import get_component_ids, with_conflicting_columns


def make_embeddings_df(rows):
    return make_df(rows, "vec_id long, embedding array<double>")


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = get_component_ids(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(is_similar))
    )
    return sorted(
        (n, matches - 1, component_ids[n], component_ids[n] == n)
        for n, matches in zip(ids, is_similar.sum(1))
    )


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_brute_force(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(columns["vec_id"], np.array(columns["embedding"]))
    assert values(queries.embedding_dedup(spark, sample_dir)) == expected


def test_counts_each_edge_once_in_dense_sparse_and_duplicate_clusters(small_tiles):
    rng = np.random.default_rng(1)
    centers = l2_normalize(rng.normal(size=(60, 24)))
    dense, sparse = (
        rotate_vectors(centers[[n] * 120], c, rng) for n, c in ((0, 0.995), (1, 0.972))
    )
    borderline = [
        rotate_vectors(centers[2:], cosine, rng) for cosine in (0.950001, 0.949999)
    ]
    vectors = np.vstack(
        [centers, dense, sparse, *borderline, sparse[[0] * 30], 5 * centers[:5]]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(enumerate(vectors.tolist())), recall=1 - 1e-6
    )
    assert values(result_df) == brute_force_dedup(list(range(len(vectors))), vectors)


def test_handles_edge_case_rows():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (24, [1.0] * 50_000),
        (None, [7.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings_df(rows), "node", "digest", "links", "kept"
        )
    )
    assert values(result_df) == [
        (None, 0, None, True),
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in (22, 23, 24)),
    ]


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_vectors(make_embeddings_df([])).isEmpty()


@pytest.mark.parametrize("directions", [900, 70_000])
def test_list_decoding_matches_exhaustive_search(directions):
    code = ProductCode(48, directions, (3,))
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(30, 48)))
    expected = set()
    for row, block_scores in enumerate(code.block_scores(vectors).transpose(1, 0, 2)):
        scores = np.array(list(map(sum, product(*block_scores.tolist()))))
        expected |= {
            (row, n)
            for n in np.flatnonzero(scores >= min(code.threshold, scores.max()))
        }
    assert sorted(zip(*code.decode(vectors))) == sorted(expected)


@pytest.mark.parametrize("length, table_size", [(64, 10**3), (64, 10**8), (768, 10**5)])
def test_meets_target_recall_at_similarity_threshold(length, table_size):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.normal(size=(2000, length)))
    rotated = rotate_vectors(vectors, 0.95, rng)
    matched_rows = set()
    for code in FilterPlan.reaching(0.999, 0.95, length, table_size, seed=0).build():
        collisions = set(zip(*code.decode(vectors))) & set(zip(*code.decode(rotated)))
        matched_rows |= {row for row, _ in collisions}
    assert len(matched_rows) >= 0.997 * len(vectors)
