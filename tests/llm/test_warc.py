"""Round-trip tests for WARC archives and their index. All pages are synthetic."""

import gzip
import hashlib
import os
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stopclock.llm import queries, sql, warc, warc_format
from tests.builders import utc_time, make_df
from tests.comparing import assert_same_rows, only, collect_records, run_sql, values
from tests.llm.corpus import generate_text, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (None, "http://a.test/", LARGE),
    (1, "http://a.test/ö x\r\nWARC-Type: revisit", LARGE),
    (2, None, LARGE),
    (3, "http://a.test/3", SMALL),
    (4, "http://a.test/4", SMALL),
    (5, "", None),
    (6, "http://a.test/6", "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"),
    *[(7, "http://a.test/7", generate_text(1, 400))] * 2,
    (8, "http://a.test/8", generate_text(2, 600_000)),
]


def make_pages_df(rows):
    return make_df(rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("crawl") / "new archives")


@pytest.fixture(scope="module")
def index(folder):
    pages_df = with_conflicting_columns(
        make_pages_df(PAGES), "payload", "record_id", "original"
    )
    return warc.write_archives(
        pages_df.coalesce(1), folder, utc_time("12:00"), archive_bytes=1500
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_records(queries.warc_round_trip(spark, sample_dir))
    assert_same_rows(actual, run_sql(sql.ARCHIVED_PAGES_SQL, sample_dir))


def test_edge_case_rows_round_trip(index, folder):
    resolved_df = warc.resolve_revisits(warc.read_records(index, folder))
    assert values(resolved_df, "page_id", "payload", "refers_to") == [
        (page_id, (html or "").encode(), 2 if page_id in (None, 1) else None)
        for page_id, _, html in PAGES
    ]
    assert values(resolved_df.filter("page_id IN (1, 2)"), "url") == [
        None,
        "http://a.test/%C3%B6%20x%0D%0AWARC-Type:%20revisit",
    ]


def test_index_entry_points_to_one_valid_warc_record(index, folder):
    entry = only(index.filter("page_id = 3"))
    gzip_member = Path(folder, entry["archive"]).read_bytes()[entry["offset"] :][
        : entry["length"]
    ]
    header, block = gzip.decompress(gzip_member).split(b"\r\n\r\n", 1)
    lines = header.decode().split("\r\n")
    assert lines[:2] == ["WARC/1.1", "WARC-Type: response"]
    assert {
        "WARC-Date: 2024-03-15T12:00:00Z",
        f"Content-Length: {len(block) - 4}",
    } <= set(lines)
    assert block.endswith(f"\r\n\r\n{SMALL}\r\n\r\n".encode())
    assert entry["payload_digest"] == hashlib.sha1(SMALL.encode()).hexdigest()


def test_selecting_revisit_includes_referenced_response(index, folder):
    selected_df = warc.with_referenced_responses(
        index.filter("page_id IN (1, 3)"), index
    )
    resolved_df = warc.resolve_revisits(warc.read_records(selected_df, folder))
    payloads = [text.encode() for text in (LARGE, LARGE, SMALL)]
    assert values(resolved_df, "page_id", "payload") == list(
        enumerate(payloads, start=1)
    )


def test_scanning_archives_rebuilds_same_index(spark, index, folder):
    assert values(warc.index_archives(spark, folder)) == values(index)
    assert index.select("archive").distinct().count() > 2


def test_write_fails_if_index_exists(index, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(make_pages_df([]), folder, utc_time("12:00"))


def test_empty_input_returns_no_records(tmp_path):
    empty_index_df = warc.write_archives(
        make_pages_df([]), str(tmp_path), utc_time("12:00")
    )
    assert warc.resolve_revisits(
        warc.read_records(empty_index_df, str(tmp_path))
    ).isEmpty()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    max_gap = warc.GAP_BYTES
    max_read_size = warc.READ_BYTES
    spans = [
        ("a", 0, 10),
        ("a", 10 + max_gap, 10),
        ("a", 21 + 2 * max_gap, max_read_size),
    ]
    spans += [
        ("a", 21 + 2 * max_gap + max_read_size, 1),
        ("b", 22 + 2 * max_gap + max_read_size, 1),
    ]
    entries = [dict(zip(("archive", "offset", "length"), span)) for span in spans]
    assert list(map(len, warc.coalesce_ranges(entries))) == [2, 1, 1, 1]


def test_truncated_record_raises():
    # The record is deliberately truncated, both before and after compression.
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabc"
    with pytest.raises(ValueError, match="whole"):
        warc_format.parse_record(record)
    with pytest.raises(zlib.error):
        warc_format.decompress(warc_format.compress(record)[:-3])


def test_relative_path_resolves_consistently_across_tasks(spark, tmp_path):
    relative_dir = os.path.relpath(tmp_path / "crawl")
    pages_df = make_df(
        [(1, "http://a.test/", "made up")], "page_id long, url string, html string"
    )
    warc.write_archives(pages_df, relative_dir, utc_time("12:00"))
    records_df = warc.read_records(
        warc.index_archives(spark, relative_dir), relative_dir
    )
    assert values(records_df, "page_id", "payload") == [(1, b"made up")]
