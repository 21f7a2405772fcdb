"""Tests for the corpus CLI, including chaining one command's output into the next."""

import pyarrow.parquet as pq
import pytest

from stopclock.llm import queries, warc
from stopclock.llm.cli import main
from stopclock.llm.exact_dedup import DigestIndex, find_exact_duplicates
from stopclock.llm.vocabulary import resolve_tokenizer_path
from tests.builders import utc_time, make_df
from tests.llm.corpus import make_documents_df, generate_text

TEXTS = [generate_text(seed, 30) for seed in (0, 0, 1)]


@pytest.fixture
def run(tmp_path):
    make_documents_df(enumerate(TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_command(command: str, source: str, *options: str) -> dict[str, list]:
        main(
            [
                command,
                *options,
                "--input",
                str(tmp_path / source),
                "--output",
                str(tmp_path / command),
            ]
        )
        table = pq.read_table(tmp_path / command)
        return table.sort_by(table.column_names[0]).to_pydict()

    return run_command


def test_runs_query_by_name(run):
    assert run("query", ".", "exact_dedup")["keep_id"] == [0, 0, 2]


def test_admit_outputs_only_unseen_texts(run, spark, tmp_path):
    index_path = str(tmp_path / "index")
    find_exact_duplicates(
        make_documents_df([(9, TEXTS[2])]), DigestIndex(spark, index_path, buckets=2)
    )
    assert run("admit", "documents.parquet", "--index", index_path) == {
        "doc_id": [0],
        "text": TEXTS[:1],
    }


def test_encode_decode_and_pack_are_consistent(run):
    tokenizer_args = ("--tokenizer", resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    encoded = run("encode", "documents.parquet", *tokenizer_args)
    assert run("decode", "encode", *tokenizer_args)["text"] == TEXTS
    packed = run("pack", "documents.parquet", *tokenizer_args, "--window", "64")
    assert sum(packed["tokens"]) == sum(len(ids) + 1 for ids in encoded["ids"])


def test_extract_resolves_revisit_record_payload(run, tmp_path):
    # The pages are synthetic test data.
    rows = [(page_id, f"http://a.test/{page_id}", "x" * 1000) for page_id in range(3)]
    pages_df = make_df(rows, "page_id long, url string, html string")
    warc.write_archives(pages_df, str(tmp_path / "crawl"), utc_time("12:00"))
    actual = run("extract", "crawl", "--where", "url LIKE '%/0'")
    assert (actual["refers_to"], actual["payload"]) == ([2], [b"x" * 1000])
