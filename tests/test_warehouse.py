"""Tests which warehouse table data each write mode overwrites and which it preserves."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from stopclock.session import CHECKPOINT_SETTING
from stopclock.sources.warehouse import MissingTableError, TableSpec, Warehouse
from tests.builders import DAY, day, make_df
from tests.comparing import get_data_file_mtimes, values

DAILY_SPEC = TableSpec("layer", "daily", part="day")
MONTHLY_SPEC = TableSpec("layer", "monthly", part="day", monthly=True)
LOG_SPEC = TableSpec("layer", "log", part="day", batched=True)


def make_day_text_df(*rows):
    return make_df(rows, "day date, text string")


def test_reading_missing_table_raises(warehouse):
    assert not warehouse[DAILY_SPEC].exists()
    with pytest.raises(MissingTableError):
        warehouse[DAILY_SPEC].read()


def test_empty_table_preserves_schema(warehouse):
    stored_df = (
        warehouse[DAILY_SPEC]
        .replace(make_day_text_df((DAY, "old")))
        .replace(make_day_text_df())
        .read()
    )
    assert (stored_df.dtypes, stored_df.count()) == (make_day_text_df().dtypes, 0)


@pytest.mark.parametrize("spec", [DAILY_SPEC, MONTHLY_SPEC])
def test_partition_overwrite_clears_empty_target_days_and_preserves_others(
    warehouse, spec
):
    dates = [None, DAY, day(1), day(40), day(80)]
    table = warehouse[spec].replace(
        make_day_text_df(*((partition_date, "old") for partition_date in dates))
    )
    table.replace_parts(
        make_day_text_df((DAY, "new"), (day(2), "new")), [None, DAY, day(2), day(40)]
    )
    assert dict(values(table.read())) == {
        DAY: "new",
        day(1): "old",
        day(2): "new",
        day(80): "old",
    }
    assert table.read().count() == 4
    assert values(table.read([day(1), day(200)])) == [(day(1), "old")]


@pytest.mark.parametrize("spec", [DAILY_SPEC, TableSpec("gold", "undivided")])
def test_failed_write_preserves_existing_data(warehouse, spec):
    table = warehouse[spec].replace(make_day_text_df((DAY, "old")))
    failing_df = table.read().withColumn("text", raise_error("text").cast("string"))
    with pytest.raises(PySparkException):
        table.replace_parts(failing_df, [DAY])
    with pytest.raises(PySparkException):
        table.replace(failing_df, grouped=True)
    assert values(table.read()) == [(DAY, "old")]


def test_only_skewed_partition_is_split_into_multiple_files(spark, warehouse):
    day_col = when(col("id") == 0, lit(day(1))).otherwise(lit(DAY))
    skewed_df = spark.range(100_000, numPartitions=4).select(day_col.alias("day"), "id")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        written_files = get_data_file_mtimes(
            warehouse[DAILY_SPEC].replace(skewed_df).path
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files_per_day = Counter(path.split("/")[0] for path in written_files)
    assert files_per_day[f"day={DAY}"] > files_per_day[f"day={day(1)}"] == 1


def test_table_overwrite_allows_schema_change(warehouse):
    table = warehouse[DAILY_SPEC].replace(make_day_text_df((DAY, "old")))
    table.replace(make_df([(day(1), 7)], "day date, number int"))
    assert values(table.read()) == [(day(1), 7)]


def test_read_newest_returns_latest_non_empty_partition(warehouse):
    table = warehouse[DAILY_SPEC].replace(
        make_day_text_df((DAY, "kept"), (day(1), "withdrawn"))
    )
    assert values(table.replace_parts(make_day_text_df(), [day(1)]).read_newest()) == [
        (DAY, "kept")
    ]


def test_integer_partitions_are_overwritten_independently(warehouse):
    def make_bucket_df(*rows):
        return make_df(rows, "bucket long, text string")

    table = warehouse[TableSpec("layer", "buckets", part="bucket")]
    table.replace(make_bucket_df((0, "old"), (1, "old"), (2, "old")))
    table.replace_parts(make_bucket_df((1, "new")), [0, 1])
    assert values(table.read()) == [(1, "new"), (2, "old")]


def test_write_batch_is_idempotent(warehouse):
    log_table = warehouse[LOG_SPEC].write_batch(make_day_text_df((DAY, "first")), 0)
    log_table.write_batch(make_day_text_df((DAY, "second")), 1).write_batch(
        make_day_text_df((DAY, "second")), 1
    )
    assert values(log_table.read()) == [(DAY, "first", 0), (DAY, "second", 1)]


def test_progress_watermark_never_decreases(warehouse):
    progress = warehouse.progress("job")
    assert progress.reached() is None
    for watermark in (9, 10, 10, 2):
        progress.advance(watermark)
    assert warehouse.progress("job").reached() == 10


def test_scratch_warehouses_have_unique_roots_under_checkpoint_dir(spark):
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.root != second.root
    assert spark.conf.get(CHECKPOINT_SETTING) in first.root
