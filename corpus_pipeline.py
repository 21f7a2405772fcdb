"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns and pass nulls in those columns through. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stopclock.llm.exact_dedup import DigestIndex, find_exact_duplicates
from stopclock.llm.joins import filter_by_verdicts
from stopclock.llm.queries import packing_plan, toxicity_model
from stopclock.llm.simhash import find_near_duplicates
from stopclock.llm.substring_dedup import deduplicate_substrings
from stopclock.llm.tables import read_corpus_table, new_scratch_path
from stopclock.llm.toxicity import drop_toxic_documents
from stopclock.sources.folders import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    return drop_toxic_documents(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, keeping one row with the lowest ``doc_id``.

    Null text is treated as an empty string.
    """
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    return filter_by_verdicts(docs, find_exact_duplicates(docs, index))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ``doc_id`` per SimHash cluster.

    Texts with no words form a single cluster.
    """
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages that duplicate earlier ones, and recompute ``n_chars``.

    Documents left empty are dropped; those that were already null or blank are kept.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Null text yields only the end-of-document token.
    """
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``work_dir`` as Parquet.

    ``work_dir`` defaults to a new scratch path on the cluster's shared storage. Pass the
    ``work_dir`` of a failed run to resume it, skipping the completed stages.
    """
    work_folder = Folder(spark, work_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt = 1
        while work_folder.has(f"{name}-{attempt}") and not work_folder.has(
            f"{name}-{attempt}/_SUCCESS"
        ):
            attempt += 1
        output_path = f"{work_folder.path}/{name}-{attempt}"
        if not work_folder.has(f"{name}-{attempt}"):
            stage(spark, docs, sf_dir).write.parquet(output_path, compression="zstd")
        docs = spark.read.parquet(output_path)
    return docs
