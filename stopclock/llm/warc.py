"""Write WARC archives and read them through an index.

The index stores the archive, offset, length, URL and digest of every record. Records are selected
from it with any filter or join. Their byte ranges are then sorted and nearby ranges coalesced into
one read, so I/O scales with the selection and a large archive is read by many tasks.

Tasks access the archives through Arrow's file systems: a shared mount, HDFS, S3 or GCS. As in
Spark, a path without a scheme resolves to the cluster's default file system.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.functions.columns import integer_divide
from stopclock.llm.joins import sparse_left_join
from stopclock.llm.tables import sanitize_text
from stopclock.llm.tasks import iter_text_slices
from stopclock.llm.warc_format import (
    REVISIT,
    build_record,
    compress,
    decompress,
    parse_record,
    scan_members,
)
from stopclock.session import checkpoint, prepare_lookup_for_join
from stopclock.sources.folders import Folder

INDEX_FOLDER = "index"
MIN_REVISIT_BYTES = 1000
# Roll over to a new archive at either limit: a task buffers index entries until the file is named.
ARCHIVE_BYTES = 2**30
ARCHIVE_RECORDS = 200_000
# One read covers at most about READ_BYTES, and reads through gaps of up to GAP_BYTES to avoid a seek.
READ_BYTES = 2**20
GAP_BYTES = 2**16

_HEADER_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "refers_to_record": pa.string(),
    "payload_digest": pa.string(),
}
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(_LOCATION_FIELDS | _HEADER_FIELDS)
_RECORD_SCHEMA = pa.schema(_HEADER_FIELDS | {"payload": pa.binary()})
_ENTRIES_PER_BATCH = 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` stores the payload and the others become revisits. The index is committed last, to
    ``folder/index``, which must not exist. It is the source of truth for which archives are valid,
    so failed tasks can be retried safely.

    Null HTML is stored as empty, long HTML is not truncated, and a null ID or URL is omitted from
    the record. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces an empty index.
    """
    folder = Folder(pages.sparkSession, folder).full_path()
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    records = records.withColumn("payload_digest", sha1("payload"))
    records = records.withColumn("record_id", _record_id())
    canonical_page = F.max(struct("page_id", "record_id", "url"))
    originals = checkpoint(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(canonical_page.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    records_to_write = sparse_left_join(
        records, originals, originals.select("payload_digest")
    ).select(
        *records.columns,
        original["record_id"].alias("refers_to_record"),
        original["url"].alias("refers_to_url"),
    )
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_records, folder=folder, date=date, archive_bytes=archive_bytes
    )
    records_to_write.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/{INDEX_FOLDER}"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by ``write_archives``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/{INDEX_FOLDER}"
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index for a folder of unindexed ``*.warc.gz`` files by streaming each file."""
    folder = Folder(spark, folder).full_path()
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    names = files.select(substring_index("path", "/", -1).alias("archive"))
    return names.mapInArrow(
        partial(_scan_archives, folder=folder), from_arrow_schema(_INDEX_SCHEMA)
    )


def with_referenced_responses(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Extend a selection from ``index`` with the responses that its revisits reference."""
    referenced_ids = selection.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    missing_ids = referenced_ids.join(selection, "record_id", "left_anti")
    return selection.unionByName(index.join(missing_ids, "record_id", "left_semi"))


def read_records(selection: DataFrame, folder: str) -> DataFrame:
    """Read the header fields and ``payload`` of the records for the selected index rows.

    All values come from the archive. A revisit's payload is null, and a corrupt record raises.
    """
    folder = Folder(selection.sparkSession, folder).full_path()
    return (
        selection.select(*_LOCATION_FIELDS)
        .repartition("archive", integer_divide(col("offset"), READ_BYTES))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_read_ranges, folder=folder), from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response's ``inherited_cols``, and its page ID as ``refers_to``.

    These are null if the response is not in ``records``; see ``with_referenced_responses``.
    """
    records = checkpoint(records)
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = records.filter(is_revisit).drop(*inherited_cols)
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses = records.join(
        prepare_lookup_for_join(referenced_ids), "record_id", "left_semi"
    ).selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *inherited_cols
    )
    # Checkpoint first, so that a skewed join can split one response's revisits across tasks.
    resolved = revisits.join(
        checkpoint(responses.distinct()), "refers_to_record", "left"
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted index entries so that each group can be fetched in a single read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["archive"] != group[0]["archive"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP_BYTES
            or entry["offset"] - group[0]["offset"] >= READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _record_id() -> Column:
    """Derive a deterministic UUID from the record's content, so it is stable across retries."""
    digest = md5(to_json(struct("page_id", "url", "payload_digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _index_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch = []
    for entry in entries:
        batch.append({name: entry[name] for name in _INDEX_SCHEMA.names})
        if len(batch) == _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)
            batch = []
    yield pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write pages to archives and yield their index entries.

    Each archive is renamed to its content hash once complete, so task attempts cannot corrupt
    each other's output.
    """
    fs, root = _resolve_file_system(folder)
    pages = (
        page
        for batch in iter_text_slices(batches, "payload")
        for page in batch.to_pylist()
    )

    def write_archive(temp_path: str, first_page: dict, hasher) -> Iterator[dict]:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as stream:
            for page in islice(chain([first_page], pages), ARCHIVE_RECORDS):
                record = build_record(page, date)
                member = compress(record)
                location = {
                    "archive": None,
                    "offset": stream.tell(),
                    "length": len(member),
                }
                stream.write(member)
                hasher.update(member)
                yield parse_record(record) | location
                if stream.tell() >= archive_bytes:
                    return

    for first_page in pages:
        fs.create_dir(root)
        temp_path, hasher = f"{root}/.{uuid.uuid4().hex}.draft", hashlib.sha1()
        index_batches = list(
            _index_batches(write_archive(temp_path, first_page, hasher))
        )
        name = f"{hasher.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        for batch in index_batches:
            yield batch.set_column(0, "archive", pa.repeat(name, len(batch)))


def _scan_archives(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
            yield from _index_batches(
                parse_record(record)
                | {"archive": name, "offset": offset, "length": length}
                for offset, length, record in scan_members(stream)
            )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for group in coalesce_ranges(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
        with fs.open_input_file(f"{root}/{group[0]['archive']}") as archive:
            data = memoryview(archive.read_at(end - start, start))
        members = (
            data[entry["offset"] - start :][: entry["length"]] for entry in group
        )
        yield pa.RecordBatch.from_pylist(
            [parse_record(decompress(m)) for m in members], _RECORD_SCHEMA
        )
