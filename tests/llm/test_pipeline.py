"""Tests that each pipeline stage removes exactly the toxic or duplicate content injected for it."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from stopclock.llm.tables import CORPUS_TABLES
from tests.builders import make_df
from tests.comparing import get_data_file_mtimes, values
from tests.llm.corpus import generate_text, with_conflicting_columns

PASSAGE = generate_text(1000, 50)
LONG = generate_text(1001, 30_000)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 40) for doc_id in range(60)} | {
    60: LONG,
    61: PASSAGE,
    62: None,
}
# A nonsense word serves as a placeholder for toxic language.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} grobnik grobnik" for doc_id in range(100, 130)
}
EXACT_DUPLICATES = {200: CLEAN_DOCS[0].replace(" ", "\n"), 201: ""}
NEAR_DUPLICATES = {300: f"{LONG} more", 301: CLEAN_DOCS[1].upper().replace("Ä", "ä")}
SUBSTRING_DUPLICATES = {
    400: f"{generate_text(400, 44)} {PASSAGE} {generate_text(401, 44)}"
}


def make_corpus_df(documents):
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in documents
    ]
    return make_df(rows, CORPUS_TABLES["documents"])


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | EXACT_DUPLICATES
        | NEAR_DUPLICATES
        | SUBSTRING_DUPLICATES
    )
    make_corpus_df(texts.items()).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, None, int(doc_id in TOXIC_DOCS))
        for doc_id in [*range(50), *range(100, 125)]
    ]
    make_df(labels, CORPUS_TABLES["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_stages_remove_injected_content_and_failed_run_resumes(
    spark, data_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("int(raise_error('stopped'))")

    patched_stages = [*corpus_pipeline.STAGES[:4], ("packing", failing_stage)]
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(corpus_pipeline, "STAGES", patched_stages)
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    mtimes_before_resume = get_data_file_mtimes(str(tmp_path))
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert mtimes_before_resume.items() <= get_data_file_mtimes(str(tmp_path)).items()

    def read_stage_output(stage: str, column: str = "text") -> dict:
        return dict(
            values(
                spark.read.parquet(str(Path(tmp_path, f"{stage}-1"))), "doc_id", column
            )
        )

    deduplicated_text = f"{generate_text(400, 44)} {generate_text(401, 44)}"
    assert (
        read_stage_output("toxicity")
        == CLEAN_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES | SUBSTRING_DUPLICATES
    )
    assert (
        read_stage_output("exact_dedup")
        == CLEAN_DOCS | NEAR_DUPLICATES | SUBSTRING_DUPLICATES
    )
    assert read_stage_output("simhash_dedup") == CLEAN_DOCS | SUBSTRING_DUPLICATES
    assert read_stage_output("substring_dedup") == CLEAN_DOCS | {400: deduplicated_text}
    assert read_stage_output("substring_dedup", "n_chars")[400] == len(
        deduplicated_text
    )
    assert set(values(pieces_df, "doc_id")) == {*CLEAN_DOCS, *SUBSTRING_DUPLICATES}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [None, 1, 2, 3, 3]),
        ("exact_dedup", [None, 1, 3]),
        ("simhash_dedup", [None, 1, 3]),
        ("substring_dedup", [None, 1, 2, 3, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_corpus_df(
        [(None, CLEAN_DOCS[5]), (1, None), (2, ""), *[(3, CLEAN_DOCS[6])] * 2]
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept", "fingerprint", "row", "row_key", "start"
    )
    result_df = stage(spark, docs_df, data_dir)
    assert values(result_df, "doc_id") == kept
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, make_corpus_df([]), data_dir).isEmpty()
