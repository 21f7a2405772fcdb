"""Warehouse data quality checks and the quality gate that blocks publishing of failing dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    when,
)

from stopclock.functions.labels import train_key
from stopclock.operators import buckets, gold, star, stops
from stopclock.operators.buckets import BUCKET, Buckets, day_sizes
from stopclock.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Verdict,
    run_checks,
    uses_of,
    with_uses,
)
from stopclock.plans.layers import PRIMARY_KEYS, Star, key_checks, stored_star
from stopclock.rules import STOP_TYPES
from stopclock.schemas import JOURNEY_KEY
from stopclock.session import checkpoint, checkpoint_concurrently, run_concurrently
from stopclock.sources import layout
from stopclock.sources.warehouse import Days, Warehouse, in_partitions

_FACT = "fact_train_stops"
_STAR_LAYERS = ("raw", "silver")

WAREHOUSE_CHECKS = (
    *(
        check
        for layer in _STAR_LAYERS
        for table, key in PRIMARY_KEYS.items()
        for check in key_checks(layer, table, key)
    ),
    *(NotNull(layer, _FACT, "stop_type") for layer in _STAR_LAYERS),
    *(AcceptedValues(layer, _FACT, "stop_type", STOP_TYPES) for layer in _STAR_LAYERS),
    NotNull("silver", _FACT, "train_key"),
    NotNull("silver", _FACT, "station_code"),
    Relationship("silver", _FACT, "train_key", parent="dim_trains"),
    *key_checks("gold", layout.GOLD_STATIONS.name, "station_code"),
    *key_checks("gold", layout.GOLD_DAILY.name, "departure_date"),
)


def check_warehouse(warehouse: Warehouse, days: Days | None = None) -> Verdict:
    """Run the data quality checks on the stored tables and write the results to ``check_results``.

    If provided, ``days`` limits the star schema checks to those departure dates.
    """
    raw = stored_star(warehouse, days)
    check_result = _check_layers(
        raw,
        warehouse[layout.SILVER_FACT].read(days),
        warehouse[layout.GOLD_STATIONS].read(),
        warehouse[layout.GOLD_DAILY].read(),
        raw.fact_train_stops.count(),
    )
    warehouse[layout.CHECK_RESULTS].replace(check_result.results)
    return check_result


def check_archive(archive: DataFrame, stations: DataFrame) -> Verdict:
    """Run the data quality checks on layers built from the archive without the usual cleansing.

    Stops with a null type stay in the fact table and every journey header version stays in the
    train dimension, so the results reflect the quality of the feed rather than the warehouse.

    Stop IDs are prefixed with the journey key, so duplicates can be counted within each bucket.
    """
    daily_counts = day_sizes(archive)
    # The IDs make the sorted rows about 50% wider, so use fewer rows per task.
    bucketing = Buckets.for_days(
        archive.sparkSession, daily_counts, buckets.BUCKET_ROWS * 2 // 3
    )
    group_keys = [*JOURNEY_KEY, BUCKET]
    deduped_df = stops.deduplicate_stops(
        stops.filter_valid_rows(archive), buckets=bucketing, id_grouping=group_keys
    )
    counted_df = with_uses(deduped_df, "stop_id", group_keys)
    unvalidated_df = stops.with_late_flag(
        star.build_fact_stops(counted_df, uses_of("stop_id"))
    )
    fact, trains = checkpoint_concurrently(
        unvalidated_df.drop("scheduled_time", "track"),
        star.get_header_versions(archive).select(
            train_key().alias("train_key"), "departure_date"
        ),
    )
    raw = Star(fact, trains, star.build_dim_date(trains), star.dim_stations(stations))
    gold_stations, gold_daily = checkpoint_concurrently(
        gold.compute_station_punctuality(fact, raw.dim_stations).select("station_code"),
        gold.compute_daily_punctuality(fact).select("departure_date"),
    )
    return _check_layers(
        raw, fact, gold_stations, gold_daily, sum(daily_counts.values())
    )


def _check_layers(
    raw: Star,
    silver_fact: DataFrame,
    gold_stations: DataFrame,
    gold_daily: DataFrame,
    stop_count: int,
) -> Verdict:
    tables = {
        (layer, name): df
        for layer in _STAR_LAYERS
        for name, df in raw._asdict().items()
    }
    tables["silver", _FACT] = silver_fact
    tables["gold", layout.GOLD_STATIONS.name] = gold_stations
    tables["gold", layout.GOLD_DAILY.name] = gold_daily
    return run_checks(tables, WAREHOUSE_CHECKS, {PRIMARY_KEYS[_FACT]: stop_count})


def publish_valid_days(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Validate each departure date and overwrite only the silver fact partitions that pass.

    A date fails if a stop has a null or unknown type, or if a journey has conflicting headers
    across loads. Its partition is left unchanged, and the offending rows are written to
    ``gate_violations`` with their ``reasons``. Returns a report with one row per date.
    """
    source_df = stops.filter_valid_rows(archive)
    deduped_df = stops.deduplicate_stops(source_df, buckets=Buckets.fitting(archive))
    candidates, conflicts = checkpoint_concurrently(
        star.build_fact_stops(deduped_df), _find_header_conflicts(source_df)
    )
    report = checkpoint(_validate_days(candidates, conflicts))
    passed_by_day = dict(report.select("departure_date", "published").collect())
    passed_days = [day for day, passed in passed_by_day.items() if passed]
    failed_days = [day for day, passed in passed_by_day.items() if not passed]

    valid_df = candidates.filter(in_partitions("departure_date", passed_days))
    violations = _find_violations(
        source_df.filter(in_partitions("departure_date", failed_days)), conflicts
    )
    fact_table = warehouse[layout.SILVER_FACT]
    run_concurrently(
        warehouse.spark,
        lambda: fact_table.replace_parts(
            stops.with_late_flag(valid_df), passed_days, grouped=True
        ),
        lambda: warehouse[layout.QUALITY_GATE_VIOLATIONS].replace_parts(
            violations, list(passed_by_day)
        ),
    )
    stored_by_day = fact_table.read(list(passed_by_day)).groupBy("departure_date")
    counts = stored_by_day.agg(count("*").alias("stored_stops"))
    return report.join(counts, "departure_date", "left").fillna({"stored_stops": 0})


def _find_header_conflicts(df: DataFrame) -> DataFrame:
    """Return the journeys that have more than one header version."""
    headers = star.get_header_versions(df).groupBy(*JOURNEY_KEY)
    return headers.agg((count("*") > 1).alias("header_conflict")).filter(
        "header_conflict"
    )


def _validate_days(candidates: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Count stops and violations per date, marking dates with no violations as ``published``."""
    stop_counts = candidates.groupBy("departure_date").agg(
        count("*").alias("stops"),
        count_if(_is_stop_type_missing()).alias("null_keys"),
        count_if(_is_stop_type_invalid()).alias("bad_types"),
    )
    conflict_counts = conflicts.groupBy("departure_date").agg(
        count("*").alias("header_conflicts")
    )
    return (
        stop_counts.join(conflict_counts, "departure_date", "left")
        .fillna({"header_conflicts": 0})
        .withColumn(
            "published", greatest("null_keys", "bad_types", "header_conflicts") == 0
        )
    )


def _find_violations(df: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their ``reasons``."""
    conditions = {
        "null_key": _is_stop_type_missing(),
        "bad_type": _is_stop_type_invalid(),
        "header_conflict": col("header_conflict"),
    }
    reasons = array_compact(
        array([when(condition, reason) for reason, condition in conditions.items()])
    )
    return (
        df.join(conflicts, list(JOURNEY_KEY), "left")
        .filter(greatest(*conditions.values()))
        .select(*df.columns, reasons.alias("reasons"))
    )


def _is_stop_type_missing() -> Column:
    return col("stop_type").isNull()


def _is_stop_type_invalid() -> Column:
    return ~col("stop_type").isin(*STOP_TYPES)
