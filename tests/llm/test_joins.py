"""Tests for the sparse join and tiling helpers shared by the operators."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from stopclock.llm import joins, tiles
from stopclock.llm.tables import text_hash
from tests.brute_force import group_by
from tests.comparing import values
from tests.llm.corpus import make_documents_df, with_conflicting_columns


@pytest.mark.parametrize("index_bits, most_touched", [(20, 1010), (1, 10_000)])
def test_sparse_join_matches_left_join_regardless_of_filter_saturation(
    spark, monkeypatch, index_bits, most_touched
):
    monkeypatch.setattr(joins, "_WORD_INDEX_BITS", index_bits)
    left_df = spark.range(10_000)
    right_df = left_df.filter("id % 10 = 0").withColumn("found", col("id") + 1)
    candidates_df, _ = joins.split_by_keys(left_df, right_df.select("id"))
    assert 1000 <= candidates_df.count() <= most_touched
    joined_df = joins.sparse_left_join(left_df, right_df, right_df.select("id"))
    assert values(joined_df) == [(n, None if n % 10 else n + 1) for n in range(10_000)]


def test_filter_by_verdicts_preserves_columns_and_removes_duplicates():
    docs_df = make_documents_df(
        [(1, "a"), (1, "a"), (1, "gone"), (2, "gone"), (None, "b"), (3, None)]
    )
    docs_df = with_conflicting_columns(docs_df, "row", "row_key", "kept", "_word")
    verdicts_df = docs_df.select(
        "doc_id", text_hash(), (~col("text").eqNullSafe("gone")).alias("kept")
    )
    filtered_df = joins.filter_by_verdicts(docs_df, verdicts_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text") == [(None, "b"), (1, "a"), (3, None)]


def test_tiling_covers_all_pairs_in_hot_bucket_with_bounded_tile_size(
    spark, small_tiles
):
    num_blocks = tiles.block_count(lit(200))
    members_df = spark.range(200).withColumns(
        {
            "bucket": lit(0),
            "partners": num_blocks,
            "block": tiles.block_id("id", num_blocks),
        }
    )
    replicated_rows = values(
        tiles.replicate_to_tiles(members_df, ["bucket"]), "low", "high", "id"
    )
    rows_by_tile = group_by(replicated_rows, lambda row: row[:2]).values()
    pair_counts = Counter(
        pair
        for rows in rows_by_tile
        for pair in combinations([row[2] for row in rows], 2)
    )
    assert len(pair_counts) == 200 * 199 // 2
    assert max(map(len, rows_by_tile)) <= 50
