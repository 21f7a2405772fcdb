"""Jobs that convert staged JSON and polled documents into bronze tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    transform,
    when,
)

from stopclock.functions.clock import parse_date
from stopclock.operators import bronze
from stopclock.operators.polls import filter_by_service_date
from stopclock.plans import changes
from stopclock.schemas import FILE_KEY
from stopclock.session import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    repartition_to_cores,
)
from stopclock.sources import layout
from stopclock.sources.staging import journey_file_name
from stopclock.sources.warehouse import Days, Table, Warehouse, get_partition_values


def convert_journey_files(
    warehouse: Warehouse, files: DataFrame, day: date | None = None
) -> Table:
    """Convert the staged journey files for all days, or for one day such as ``fetch.yesterday``.

    Each converted file overwrites the rows for its feed and day. All other rows are kept, including
    those from files that are now rejected or no longer staged. Each file's status is written to
    ``journey_file_report``, and its current and previous departure dates go to the change log.
    """
    if day:
        files = files.filter(col("file_name") == journey_file_name(lit(day)))
    parsed = checkpoint(bronze.parse_journey_files(repartition_to_cores(files)))
    is_converted = col("status") == bronze.CONVERTED
    converted_keys = parsed.filter(is_converted).select("feed_id", "file_date")
    dates = transform(array_distinct("records.departure_date"), parse_date)
    entries = parsed.withColumn("departure_dates", array_compact(dates)).drop("records")
    file_days, converted_days, departure_dates = (
        entries.withColumn("departure", explode_outer("departure_dates"))
        .withColumn("converted_date", when(is_converted, col("file_date")))
        .agg(*map(collect_set, ("file_date", "converted_date", "departure")))
        .first()
    )

    table = warehouse[layout.BRONZE_STOPS]
    manifest = warehouse[layout.CONVERTED_FILES]
    if manifest.exists():
        previous = manifest.read(file_days).select(
            *FILE_KEY, col("departure_dates").alias("held")
        )
        entries = entries.join(previous, list(FILE_KEY), "left")
        departure_dates += get_partition_values(
            entries.filter(is_converted), explode("held")
        )
        entries = entries.withColumn(
            "departure_dates", coalesce("departure_dates", "held")
        )
    changes.record_changed_days(warehouse, set(departure_dates))
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(
            bronze.journey_file_rows(parsed), converted_days, converted_keys
        ),
        lambda: warehouse[layout.JOURNEY_FILE_REPORT].replace(
            bronze.file_report(parsed)
        ),
    )
    # Write the manifest last, so the files are still treated as new if the job fails.
    manifest.upsert(
        entries.to(manifest.spec.schema), [None, *file_days], parsed.select(*FILE_KEY)
    )
    return table


def convert_new_files(warehouse: Warehouse) -> bool:
    """Convert staged files written since their last conversion. Return False if there are none."""
    staging = warehouse[layout.STAGED_FILES]
    version_key = [*FILE_KEY, "written_at"]
    new_files = staging.read().select(*version_key, "file_date")
    converted = warehouse[layout.CONVERTED_FILES].read_if_stored(
        [None, *staging.days()]
    )
    new_files = checkpoint(
        new_files
        if converted is None
        else new_files.join(converted, version_key, "left_anti")
    )
    days = get_partition_values(new_files, "file_date")
    if None in days:
        convert_station_files(warehouse, staging.read())
    if days:
        new_keys = broadcast_if_small(new_files, new_files.count())
        convert_journey_files(
            warehouse, staging.read(days).join(new_keys, version_key, "left_semi")
        )
    return bool(days)


def read_bronze_stops(
    warehouse: Warehouse, departure_dates: Days | None = None
) -> DataFrame | None:
    """Read bronze stops, optionally pruned to the partitions that contain ``departure_dates``.

    Return None if nothing has been converted yet.
    """
    manifest = warehouse[layout.CONVERTED_FILES]
    file_days = None
    if departure_dates is not None and manifest.exists():
        has_requested_date = arrays_overlap(
            "departure_dates", lit(list(departure_dates)).cast("array<date>")
        )
        file_days = get_partition_values(
            manifest.read().filter(has_requested_date), "file_date"
        )
    return warehouse[layout.BRONZE_STOPS].read_if_stored(file_days)


def convert_station_files(warehouse: Warehouse, files: DataFrame) -> Table:
    """Overwrite bronze stations and list missing or unreadable files in ``station_file_report``."""
    parsed = checkpoint(bronze.parse_station_files(files))
    table = warehouse[layout.BRONZE_STATIONS]
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(bronze.station_file_rows(parsed)),
        lambda: warehouse[layout.STATION_FILE_REPORT].replace(
            bronze.file_report(parsed)
        ),
    )
    return table


def convert_polls(
    warehouse: Warehouse, journeys: DataFrame, day: date | None = None
) -> Table:
    """Overwrite the bronze partition of each valid departure date in ``journeys``, or only ``day``.

    Other partitions are left untouched, and a day without documents is skipped.
    """
    service_date = parse_date("departure_date")
    valid_journeys = filter_by_service_date(journeys, day).filter(
        service_date.isNotNull()
    )
    table = warehouse[layout.BRONZE_POLLED_STOPS]
    return table.replace_parts(
        bronze.flatten_journeys(valid_journeys),
        get_partition_values(valid_journeys, service_date),
    )


def quarantine_invalid_dates(warehouse: Warehouse, journeys: DataFrame) -> DataFrame:
    """Store the documents with an impossible date as ``misdated_journeys``; return the others."""
    valid_journeys, invalid_journeys = bronze.split_by_date_validity(journeys)
    warehouse[layout.MISDATED_JOURNEYS].replace(invalid_journeys)
    return valid_journeys
