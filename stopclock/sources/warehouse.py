"""Plain Parquet or JSON tables under one root directory, overwritten in full or by partition."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, trunc
from pyspark.sql.types import StructType

from stopclock.functions.columns import ColumnOrName, as_column
from stopclock.session import checkpoint, run_concurrently, get_shared_dir
from stopclock.sources.folders import Folder

PartitionValue = date | int | None
PartitionValues = Collection[PartitionValue]
Days = Collection[date | None]

_SCHEMA_FILE = "_schema.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}
# By default, Parquet buffers 100 rows before checking their size, and Spark reads a row group's
# strings in batches of thousands. Neither works for multi-megabyte rows.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
    "parquet.block.size": str(4 * 2**20),
}


class MissingTableError(LookupError):
    """Raised when a job needs a table that no upstream job has written."""


@dataclass(frozen=True)
class TableSpec:
    """The name and storage layout of a table.

    ``part`` is the partition column: usually a date, otherwise a time slot or bucket number.
    ``monthly`` partitions by month instead of day, which avoids small files for summary tables.
    A ``batched`` table is also partitioned by batch ID, so replaying a batch overwrites it.
    ``schema`` is enforced on write; without it, the schema is taken from the data first written.
    ``huge_rows`` tunes Parquet for tables that store entire payloads.
    """

    layer: str
    name: str
    part: str | None = None
    monthly: bool = False
    batched: bool = False
    schema: StructType | None = None
    file_format: str = "parquet"
    huge_rows: bool = False

    @property
    def part_folder(self) -> str | None:
        """The physical partition column: ``part``, or the month column derived from it."""
        return f"{self.part}_month" if self.monthly else self.part


def get_partition_values(
    df: DataFrame, partition_col: ColumnOrName
) -> list[PartitionValue]:
    """Collect the distinct days, time slots or buckets. Their count does not grow with traffic."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def in_partitions(column: ColumnOrName, partitions: PartitionValues) -> Column:
    """Return a null-safe predicate for ``column`` being in ``partitions``. None matches null."""
    column = as_column(column)
    is_listed = column.isin([value for value in partitions if value is not None])
    return (
        column.isNull() | is_listed
        if None in partitions
        else column.isNotNull() & is_listed
    )


class Table:
    """A warehouse table. All writes are idempotent."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.layer}/{spec.name}"
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Check for the schema file, saved last to mark a completed write, even an empty one."""
        return self._folder.has(_SCHEMA_FILE)

    def days(self) -> list[date]:
        """List the partition dates of a date-partitioned table without reading any data."""
        values = [name.partition("=")[2] for name in self._all_folders()]
        return sorted(
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        )

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read all rows, or only ``partitions`` if partitioned, without listing the others."""
        if partitions is None or not self.spec.part:
            return self._load([self.path])
        df = self._load_folders(self._stored_folders(partitions))
        return df.filter(in_partitions(self.spec.part, partitions))

    def read_if_stored(
        self, partitions: PartitionValues | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table does not exist yet."""
        return self.read(partitions) if self.exists() else None

    def read_newest(self) -> DataFrame:
        """Read the latest non-empty partition of a table partitioned by day."""
        latest_first = (self.read([day]) for day in reversed(self.days()))
        return next((df for df in latest_first if not df.isEmpty()), self.read([]))

    def holds(self, df: DataFrame) -> bool:
        """Check whether the table contains exactly the rows of ``df``. Meant for small tables."""
        stored_df = self.read_if_stored()
        return (
            stored_df is not None
            and stored_df.exceptAll(df).union(df.exceptAll(stored_df)).isEmpty()
        )

    def publish(self) -> DataFrame:
        """Register the current data as a temp view named after the table, and return it."""
        df = self.read()
        df.createOrReplaceTempView(self.spec.name)
        return df

    def create_if_absent(self) -> None:
        """Write the declared schema, creating an empty table if none exists."""
        self._folder.write_text(_SCHEMA_FILE, self.spec.schema.json())

    def replace(self, df: DataFrame, grouped: bool = False) -> Table:
        """Overwrite the whole table, leaving it unchanged if computing ``df`` fails.

        Set ``grouped`` to skip the shuffle when ``df`` is already clustered by the partition
        column. ``df`` may read from this table.
        """
        schema_string = (self.spec.schema or df.schema).simpleString()
        if not self.exists():
            self._write(df, "static", grouped)
        elif self.spec.part and self._schema().simpleString() == schema_string:
            self._swap(df, self._all_folders(), grouped)
        else:
            # A static overwrite clears the directory before computing anything, so checkpoint first.
            self._write(checkpoint(df), "static", grouped)
        return self

    def replace_parts(
        self, df: DataFrame, partitions: PartitionValues | None, grouped: bool = False
    ) -> Table:
        """Overwrite ``partitions`` (all if None) with ``df``, truncating any that get no rows.

        ``df`` may read from this table: Spark swaps the directories only after all tasks succeed.
        """
        if partitions is None or not self.spec.part:
            return self.replace(df, grouped)
        existing_dirs = self._stored_folders(partitions) if self.exists() else []
        if self.spec.monthly and existing_dirs:
            other_days_df = self._load_folders(existing_dirs).filter(
                ~in_partitions(self.spec.part, partitions)
            )
            df = df.unionByName(other_days_df)
        self._swap(df, existing_dirs, grouped)
        return self

    def upsert(
        self, df: DataFrame, partitions: PartitionValues, keys_df: DataFrame
    ) -> Table:
        """Upsert ``df`` into ``partitions``, replacing existing rows that match ``keys_df``."""
        if self.exists() and self._stored_folders(partitions):
            unmatched_df = self.read(partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            df = df.unionByName(unmatched_df)
        return self.replace_parts(df, partitions)

    def write_batch(self, df: DataFrame, batch_id: int) -> Table:
        """Append ``df`` to a batched table, overwriting any earlier attempt at the same batch."""
        self._write(df.withColumn("batch", lit(batch_id).cast("long")), "dynamic")
        return self

    def _swap(self, df: DataFrame, partition_dirs: list[str], grouped: bool) -> None:
        old_files = {
            name: self._folder.first_match(f"{name}/part-*") for name in partition_dirs
        }
        self._write(df, "dynamic", grouped)
        # Dynamic overwrite leaves stale files in partitions that get no rows, so truncate those.
        for name, file in old_files.items():
            if file and self._folder.has(f"{name}/{file}"):
                empty_df = self._load([]).drop(self.spec.part_folder)
                self._writer(empty_df).save(f"{self.path}/{name}")

    def _write(self, df: DataFrame, overwrite_mode: str, grouped: bool = False) -> None:
        spec = self.spec
        if spec.schema:
            df = df.to(spec.schema)
        schema = df.schema
        partition_cols = [spec.part_folder] if spec.part else []
        if spec.monthly:
            df = df.withColumn(spec.part_folder, trunc(spec.part, "month"))
        if partition_cols and not grouped:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        if spec.batched:
            partition_cols.append("batch")
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(partition_cols).save(self.path)
        self._folder.write_text(_SCHEMA_FILE, schema.json())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        spec = self.spec
        options = _FORMAT_OPTIONS[spec.file_format] | (
            _LARGE_ROW_OPTIONS if spec.huge_rows else {}
        )
        return df.write.format(spec.file_format).options(**options).mode("overwrite")

    def _schema(self) -> StructType:
        if not self.exists():
            raise MissingTableError(f"nothing is stored at {self.path}")
        return StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))

    def _load(self, paths: list[str]) -> DataFrame:
        schema = self._schema()
        file_format = self.spec.file_format
        reader = self.spark.read.options(
            basePath=self.path, **_FORMAT_OPTIONS[file_format]
        )
        return reader.load(paths, file_format, schema).select(schema.names)

    def _load_folders(self, names: list[str]) -> DataFrame:
        return self._load([f"{self.path}/{name}" for name in names])

    def _all_folders(self) -> list[str]:
        prefix = f"{self.spec.part_folder}="
        return [name for name in self._folder.names() if name.startswith(prefix)]

    def _stored_folders(self, partitions: PartitionValues) -> list[str]:
        return sorted(filter(self._folder.has, set(map(self._folder_name, partitions))))

    def _folder_name(self, partition: PartitionValue) -> str:
        if partition and self.spec.monthly:
            partition = partition.replace(day=1)
        return f"{self.spec.part_folder}={_NULL_PARTITION if partition is None else partition}"


class JobCheckpoint:
    """Tracks a job's progress as monotonically increasing offsets with optional metadata.

    Each offset is stored as a file name, so a crash cannot leave a partially written offset.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def points(self) -> list[int]:
        """Return all committed offsets in ascending order."""
        return sorted(map(int, self._folder.names()))

    def reached(self) -> int | None:
        """Return the latest committed offset, or None before the first commit."""
        return max(self.points(), default=None)

    def note(self, offset: int) -> Any:
        """Return the metadata committed with ``offset``."""
        return json.loads(self._folder.read_text(str(offset)) or "null")

    def advance(self, offset: int, metadata: Any = None) -> None:
        """Commit progress up to ``offset``. ``metadata`` is any JSON-serializable value."""
        self._folder.write_text(str(offset), json.dumps(metadata))


@dataclass(frozen=True)
class Warehouse:
    """The root directory for all layers. Index it with a ``TableSpec`` to get the table."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}")

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def replace_all(
        self,
        table_dfs: Mapping[TableSpec, DataFrame],
        partitions: PartitionValues | None = None,
    ) -> None:
        """Overwrite several tables concurrently: in full, or only ``partitions`` if partitioned."""
        writes = (
            partial(self[spec].replace_parts, df, partitions)
            for spec, df in table_dfs.items()
        )
        run_concurrently(self.spark, *writes)

    def publish(self, specs: Iterable[TableSpec]) -> None:
        """Register each table as a temp view under its own name, skipping missing tables."""
        for table in (self[spec] for spec in specs):
            if table.exists():
                table.publish()

    def model_folder(self, name: str) -> Folder:
        """Return the directory that stores the versions of a fitted model."""
        return Folder(self.spark, f"{self.root}/models/{name}")

    def progress_path(self, job_name: str) -> str:
        """Return the checkpoint location of a batch or streaming job."""
        return f"{self.root}/progress/{job_name}"

    def progress(self, job_name: str) -> JobCheckpoint:
        """Return the checkpoint of an incremental batch job."""
        return JobCheckpoint(Folder(self.spark, self.progress_path(job_name)))
