"""Tests for exact deduplication and the persistent digest index."""

import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stopclock.llm import queries, sql
from stopclock.llm.exact_dedup import DigestIndex, find_exact_duplicates, text_digest
from tests.comparing import assert_same_rows, collect_records, run_sql, values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "the team's index")


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_records(queries.exact_dedup(spark, sample_dir))
    assert_same_rows(actual, run_sql(sql.EXACT_DUPLICATES_SQL, sample_dir))


def test_normalizes_only_ascii_whitespace_runs(spark, folder):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\tb",
        " a b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        "a\x1cb",
    ]
    result_df = find_exact_duplicates(
        make_documents_df(enumerate(texts)), DigestIndex(spark, folder)
    )
    assert values(result_df, "doc_id", "keep_id") == list(
        enumerate([0, 0, 0, 3, 4, 5, 6])
    )
    assert values(result_df.filter("doc_id = 1"), "text_sha256") == [
        hashlib.sha256(b"a b").hexdigest()
    ]


def test_handles_edge_case_rows(spark, folder):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "!"),
        (5, "twice"),
        (5, "twice"),
    ]
    docs_df = make_documents_df([*rows, (None, "twice"), (None, "alone")])
    docs_df = with_conflicting_columns(
        docs_df, "digest", "keep_id", "kept", "text_hash"
    )
    assert values(
        find_exact_duplicates(docs_df, DigestIndex(spark, folder)), *RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        *[(5, 5, 3, True)] * 2,
    ]


def test_empty_batch_returns_no_rows(spark, folder):
    assert find_exact_duplicates(
        make_documents_df([]), DigestIndex(spark, folder)
    ).isEmpty()


def test_incremental_batch_deduplicates_against_index_and_is_idempotent(spark, folder):
    find_exact_duplicates(
        make_documents_df([(7, "old"), (8, "other")]),
        DigestIndex(spark, folder, buckets=3),
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, folder, buckets=5)
    for _ in range(2):
        result_df = find_exact_duplicates(
            make_documents_df([(1, "old"), (2, "new"), (3, "new")]), index
        )
        assert values(result_df, *RESULT_COLUMNS) == [
            (1, 7, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
    assert (index.buckets, values(index.read(), "keep_id")) == (3, [2, 7, 8])


def test_index_is_bucketed_sorted_and_not_shuffled(spark, folder, capsys):
    docs_df = make_documents_df((doc_id, str(doc_id)) for doc_id in range(200))
    index = DigestIndex(spark, folder, buckets=4)
    find_exact_duplicates(docs_df, index)
    digests_by_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(folder).glob("part-*")
    ]
    assert len(digests_by_file) == 4 and all(
        digests == sorted(digests) for digests in digests_by_file
    )

    index.merge_join(
        docs_df.select(text_digest().alias("digest")), "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, folder, tmp_path
):
    index = DigestIndex(spark, folder, buckets=2)
    target_dir = tmp_path / "compacted"
    for batch in (range(60), range(40, 100)):
        find_exact_duplicates(
            make_documents_df((doc_id, str(doc_id)) for doc_id in batch), index
        )
    for _ in range(2):
        compacted = index.compact_into(str(target_dir), buckets=3)
    assert [len(list(Path(path).glob("part-*"))) for path in (folder, target_dir)] == [
        4,
        3,
    ]
    assert values(compacted.read(), "keep_id") == list(range(100))
    result_df = find_exact_duplicates(
        make_documents_df([(500, "7"), (501, "new")]), compacted
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (500, 7, 1, False),
        (501, 501, 1, True),
    ]


def test_index_supports_relative_path(spark, tmp_path):
    index_dir = tmp_path / "index"
    find_exact_duplicates(
        make_documents_df([(1, "a")]),
        DigestIndex(spark, os.path.relpath(index_dir), buckets=1),
    )
    assert values(DigestIndex(spark, str(index_dir)).read(), "keep_id") == [1]
