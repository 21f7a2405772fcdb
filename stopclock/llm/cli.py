"""Corpus jobs on Spark. Each reads one path and writes its result to a new Parquet folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stopclock.llm import bpe, packing, queries, warc
from stopclock.llm.exact_dedup import DigestIndex, find_exact_duplicates
from stopclock.llm.joins import filter_by_verdicts
from stopclock.llm.tasks import limit_arrow_batch_size
from stopclock.session import build_session, checkpoint
from stopclock.sources.folders import Folder

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.toxicity,
        queries.url_verdicts,
        queries.exact_dedup,
        queries.simhash_dedup,
        queries.embedding_dedup,
        queries.substring_dedup,
        queries.bpe_round_trip,
        queries.sequence_packing,
        queries.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and write its result as Parquet."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    limit_arrow_batch_size(spark)
    args.run(spark, args).write.parquet(args.output, compression="zstd")


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query over a folder of corpus tables."""
    return QUERIES[args.name](spark, args.input)


def run_admit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate documents against a digest index and add the new digests to it."""
    docs = spark.read.parquet(args.input)
    index = DigestIndex(spark, args.index, args.buckets)
    return filter_by_verdicts(docs, find_exact_duplicates(docs, index))


def run_encode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Encode a Parquet table of doc_id and text to token ids."""
    return bpe.encode_documents(spark.read.parquet(args.input), args.tokenizer)


def run_decode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decode the token ids of a Parquet table to text."""
    return bpe.decode_documents(spark.read.parquet(args.input), args.tokenizer).drop(
        "ids"
    )


def run_pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack a Parquet table of doc_id and text into padded training sequences."""
    docs = spark.read.parquet(args.input)
    pieces = packing.split_into_pieces(docs, args.tokenizer, args.end_id, args.window)
    packed = packing.pack_pieces(pieces, packing.shard_count(docs), args.window)
    return packing.assemble_sequences(packed, args.pad_id, args.window)


def run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read matching records from a folder of WARC archives, indexing it first if needed."""
    if Folder(spark, args.input).has(warc.INDEX_FOLDER):
        index = warc.read_index(spark, args.input)
    else:
        index = checkpoint(warc.index_archives(spark, args.input))
    selection = warc.with_referenced_responses(index.filter(args.where), index)
    return warc.resolve_revisits(warc.read_records(selection, args.input)).filter(
        args.where
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m stopclock.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_tokenizer: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("--input", required=True)
        command.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        if needs_tokenizer:
            command.add_argument(
                "--tokenizer", required=True, help="the tokenizer's JSON file"
            )
        return command

    add_command("query", run_query).add_argument("name", choices=QUERIES)
    add_command("encode", run_encode, needs_tokenizer=True)
    add_command("decode", run_decode, needs_tokenizer=True)

    command = add_command("admit", run_admit)
    command.add_argument(
        "--index", required=True, help="the index's folder, created if need be"
    )
    command.add_argument("--buckets", type=int, help="of a new index")

    command = add_command("pack", run_pack, needs_tokenizer=True)
    command.add_argument("--window", type=int, default=packing.WINDOW)
    command.add_argument("--end-id", type=int, default=queries.END_OF_DOCUMENT)
    command.add_argument("--pad-id", type=int, default=0)

    command = add_command("extract", run_extract)
    command.add_argument(
        "--where", default="true", help="SQL on url, page_id or payload_digest"
    )
    return parser
