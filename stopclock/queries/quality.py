"""Data quality checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import audits, push_feed, trains
from stopclock.plans import quality
from stopclock.queries import inputs
from stopclock.session import repartition_to_cores
from stopclock.sources.inputs import read_table
from stopclock.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Return quality check results for all layers, raising on failure if ``must_pass`` is set."""
    stations = read_table(spark, data_dir, "stations")
    validation = quality.check_archive(inputs.read_archive(spark, data_dir), stations)
    if must_pass:
        validation.require()
    return validation.results


def quality_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish only the departure dates that pass validation, and report on every date.

    A bad load therefore delays a day's metrics instead of corrupting them.
    """
    archive = inputs.read_archive(spark, data_dir)
    return quality.publish_valid_days(
        inputs.get_or_create_warehouse(spark, warehouse), archive
    )


def stop_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and fact table row counts per departure date.

    Invalid, duplicate, superseded and fact rows sum to the bronze row count, confirming that
    deduplication dropped nothing else.
    """
    return audits.revision_audit(inputs.read_archive(spark, data_dir))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily occurrences of each field in the staged JSON, including unknown fields.

    Bronze is read with a fixed schema, so renamed or new fields would otherwise go undetected.
    """
    return audits.profile_fields(
        repartition_to_cores(read_table(spark, data_dir, "staged_files"))
    )


def implausible_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops reported more than one hour early or more than ten hours late.

    Even a few such outliers distort averages. The delay derived from the timestamps distinguishes
    data entry errors from real delays.
    """
    return audits.implausible_delays(inputs.read_archive(spark, data_dir))


def orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced station codes missing from the station dimension, with the reason.

    Their stops are included in the metrics but have no station name or map location.
    """
    stations = read_table(spark, data_dir, "stations")
    return audits.orphan_stations(inputs.read_archive(spark, data_dir), stations)


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trains per calendar day and flag days where a fetch likely failed.

    Punctuality looks normal on a partially loaded day, so only the volume reveals missing data.
    """
    return audits.daily_volume(inputs.read_archive(spark, data_dir))


def monthly_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly punctuality per train category with the published statistics.

    A consistent gap suggests a different definition of lateness; a sudden one suggests bad data.
    """
    published = read_table(spark, data_dir, "published_stats")
    return trains.monthly_vs_published(
        inputs.load_current_arrivals(spark, data_dir), published
    )


def push_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disconnects and duplicate, missing and unparseable messages per push channel.

    Missing messages were not redelivered after a reconnect, so they leave gaps on the map.
    """
    return push_feed.compute_channel_health(
        read_table(spark, data_dir, "push_messages")
    )
