"""Predefined queries that run each operator on the full tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
)

from stopclock.llm import packing, url_filter, warc
from stopclock.llm.bpe import encode_documents
from stopclock.llm.embedding_dedup import find_near_duplicate_vectors
from stopclock.llm.exact_dedup import DigestIndex, find_exact_duplicates
from stopclock.llm.language_id import identify_languages, train_language_model
from stopclock.llm.simhash import find_near_duplicates
from stopclock.llm.substring_dedup import remove_duplicate_spans
from stopclock.llm.tables import in_fold, read_corpus_table, new_scratch_path
from stopclock.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from stopclock.llm.url_filter import ALLOW, BLOCK, Rule
from stopclock.llm.vocabulary import resolve_tokenizer_path
from stopclock.queries.inputs import AS_OF

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
ENCODING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by 4-word shingles and cluster those within Hamming distance 4."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches at cosine similarity >= 0.95 and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of the 80% not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    return encode_documents(docs, path, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to trees trained on seed labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(
        url_filter.generate_seed_labels(pages, URL_RULES)
    )
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    captured_at: datetime = AS_OF,
) -> DataFrame:
    """Write all pages as WARC to ``folder`` or a scratch path, then read back their metadata."""
    folder = folder or new_scratch_path(spark, "warc")
    index = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), folder, captured_at
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_records(index, folder)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Mark which exact duplicate to keep, using the digest index in ``index_dir`` or a new one."""
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digests"))
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, index).drop("text_hash")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece when packed into 4,096-token sequences."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    return remove_duplicate_spans(read_corpus_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the documents and labels in ``data_dir``, holding out 20%."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum in place of each piece's token ids."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(docs, path, END_OF_DOCUMENT).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces, packing.shard_count(docs))
