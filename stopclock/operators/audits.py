"""Diagnostic audits that explain data anomalies rather than give a pass/fail result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    is_variant_null,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    trim,
    try_variant_get,
    upper,
    when,
)
from pyspark.sql.types import VariantType

from stopclock.functions.bitmaps import count_distinct_in_word, word_index
from stopclock.functions.clock import seconds_between
from stopclock.functions.columns import coalesce_to_zero
from stopclock.operators.buckets import BUCKET, Buckets
from stopclock.operators.journeys import LOAD_KEY, measured_delay
from stopclock.operators.stops import (
    get_current_stops_where,
    keyed_rows,
    filter_valid_rows,
)
from stopclock.rules import HOME_COUNTRY, PLAUSIBLE_RANGE
from stopclock.schemas import JOURNEY, JOURNEY_KEY, STOP_KEY, FeedType
from stopclock.session import checkpoint
from stopclock.sources.json_feeds import parse_json_records
from stopclock.sources.staging import file_date

BASELINE_DAYS = 14
LOW_VOLUME_SHARE = 0.5


def implausible_delays(
    archive: DataFrame, bounds: tuple[int, int] = PLAUSIBLE_RANGE
) -> DataFrame:
    """Return stops whose current delay is out of range, with the delay their timestamps imply."""
    delay = col("difference_minutes")
    return get_current_stops_where(archive, ~delay.between(*bounds)).select(
        *STOP_KEY,
        delay,
        when(delay < bounds[0], "too_early").otherwise("too_late").alias("violation"),
        (seconds_between("scheduled_time", "actual_time") / 60).alias("clock_minutes"),
    )


def orphan_stations(
    bronze: DataFrame, stations: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Classify station codes with no domestic dimension row as 'foreign', 'misspelt' or 'unlisted'."""
    domestic_stations = stations.filter(col("country_code") == country)
    unmatched_visits = (
        keyed_rows(bronze)
        .join(domestic_stations, "station_code", "left_anti")
        .groupBy("station_code", *JOURNEY_KEY)
        .agg(count_distinct("stop_type").alias("stops"))
    )
    usage = unmatched_visits.groupBy("station_code").agg(
        F.sum("stops").alias("stops"),
        count("*").alias("journey_count"),
        F.min("departure_date").alias("first_date"),
        F.max("departure_date").alias("last_date"),
    )
    codes = stations.select("station_code")
    reason = (
        when(col("exact").isNotNull(), "foreign")
        .when(col("tidied").isNotNull(), "misspelt")
        .otherwise("unlisted")
    )
    return (
        usage.join(codes.toDF("exact"), col("exact") == col("station_code"), "left")
        .join(
            codes.toDF("tidied"), col("tidied") == upper(trim("station_code")), "left"
        )
        .select(
            "station_code", reason.alias("reason"), *usage.drop("station_code").columns
        )
    )


def daily_volume(
    bronze: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    low_volume_share: float = LOW_VOLUME_SHARE,
) -> DataFrame:
    """Flag each calendar day's train count as 'ok', 'low' or 'missing' against a trailing median."""
    date_window = Window.orderBy("departure_date")
    daily_counts = (
        filter_valid_rows(bronze)
        .groupBy("departure_date")
        .agg(count_distinct("train_number").alias("trains"))
        .withColumn("until", date_sub(lead("departure_date").over(date_window), 1))
    )
    date_range = sequence("departure_date", coalesce("until", "departure_date"))
    calendar = daily_counts.select(
        "trains", posexplode(date_range).alias("offset", "departure_date")
    )
    train_count = col("trains")
    status = (
        when(train_count == 0, "missing")
        .when(train_count < col("baseline") * low_volume_share, "low")
        .otherwise("ok")
    )
    baseline = percentile(train_count, 0.5).over(
        date_window.rowsBetween(-baseline_days, -1)
    )
    return (
        calendar.withColumn(
            "trains", when(col("offset") == 0, train_count).otherwise(0)
        )
        .select("departure_date", train_count, baseline.alias("baseline"))
        .withColumn("status", status)
    )


def revision_audit(archive: DataFrame) -> DataFrame:
    """Reconcile bronze and fact row counts per departure date, accounting for every bronze row."""
    daily_counts = checkpoint(_daily_row_counts(archive))
    row_counts_by_date = dict(
        daily_counts.select("departure_date", "all_rows").collect()
    )
    buckets = Buckets.for_days(archive.sparkSession, row_counts_by_date)
    counts = daily_counts.unionByName(
        _stop_revision_counts(archive, buckets), allowMissingColumns=True
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce_to_zero(F.sum(column))

    return counts.groupBy("departure_date").agg(
        sum_or_zero("all_rows").alias("bronze_rows"),
        (sum_or_zero("all_rows") - sum_or_zero("keyed_rows")).alias("invalid_rows"),
        (sum_or_zero("keyed_rows") - sum_or_zero("distinct_rows")).alias(
            "repeated_rows"
        ),
        (sum_or_zero("distinct_rows") - sum_or_zero("stops")).alias("superseded_rows"),
        sum_or_zero("stops").alias("fact_rows"),
        count_if("is_reloaded").alias("reloaded_stops"),
        count_if("is_revisited").alias("revisited_stops"),
        count_if("is_disputed").alias("disputed_stops"),
    )


def _daily_row_counts(archive: DataFrame) -> DataFrame:
    """Count total, keyed and distinct rows per day. Duplicates share a load and ``stop_seq``."""
    has_key = least(*(col(name).isNotNull() for name in STOP_KEY))
    load_counts = archive.groupBy(*LOAD_KEY, word_index("stop_seq").alias("word")).agg(
        count("*").alias("all_rows"),
        count_if(has_key).alias("keyed_rows"),
        count_distinct_in_word("stop_seq", where=has_key).alias("distinct_rows"),
    )
    totals = (
        F.sum(name).alias(name) for name in ("all_rows", "keyed_rows", "distinct_rows")
    )
    return load_counts.groupBy("departure_date").agg(*totals)


def _stop_revision_counts(archive: DataFrame, buckets: Buckets) -> DataFrame:
    """Return one row per stop, with flags explaining any extra rows it has in the archive.

    Most stops have few rows, so a hash aggregation would hold an entry for nearly every row a task
    reads. Rows are sorted within each bucket instead, unless a single journey skews the bucket.
    """
    keyed_df = keyed_rows(archive).withColumn("delay", measured_delay())
    if skewed_buckets := buckets.crowded(keyed_df):
        is_skewed = buckets.number().isin(skewed_buckets)
        unskewed_counts = _count_by_sorting(buckets.deal(keyed_df.filter(~is_skewed)))
        return unskewed_counts.unionByName(
            _count_by_grouping(keyed_df.filter(is_skewed))
        )
    return _count_by_sorting(buckets.deal(keyed_df))


def _count_by_sorting(bucketed_df: DataFrame) -> DataFrame:
    """Compute revision flags from bucketed rows, keeping one row from each stop's first load.

    The windows share one sort and need no shuffle.
    """
    load_window = Window.partitionBy(*STOP_KEY, BUCKET, "ingested_at")
    ordered_window = Window.partitionBy(*STOP_KEY, BUCKET).orderBy("ingested_at")
    stop_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_repeat_visit = F.min("stop_seq").over(load_window) < F.max("stop_seq").over(
        load_window
    )
    flagged_df = bucketed_df.withColumn("visits_twice", has_repeat_visit).select(
        *STOP_KEY,
        row_number().over(ordered_window).alias("position"),
        (~col("ingested_at").eqNullSafe(F.max("ingested_at").over(stop_window))).alias(
            "is_reloaded"
        ),
        bool_or("visits_twice").over(stop_window).alias("is_revisited"),
        (F.min("delay").over(stop_window) < F.max("delay").over(stop_window)).alias(
            "is_disputed"
        ),
    )
    return (
        flagged_df.filter(col("position") == 1)
        .drop("position")
        .withColumn("stops", lit(1))
    )


def _count_by_grouping(df: DataFrame) -> DataFrame:
    """Compute the same revision flags as ``_count_by_sorting`` for skewed journeys.

    Map-side aggregation collapses duplicates, and grouping by load spreads the work across tasks.
    """
    load_stats = df.groupBy(*STOP_KEY, "ingested_at").agg(
        (F.min("stop_seq") < F.max("stop_seq")).alias("is_revisited"),
        F.min("delay").alias("least_delay"),
        F.max("delay").alias("greatest_delay"),
    )
    return load_stats.groupBy(*STOP_KEY).agg(
        lit(1).alias("stops"),
        (count("*") > 1).alias("is_reloaded"),
        bool_or("is_revisited").alias("is_revisited"),
        (F.min("least_delay") < F.max("greatest_delay")).alias("is_disputed"),
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count field occurrences per day in staged journeys and their stops to detect schema drift.

    The JSON is parsed as schemaless variants so that unknown fields are included. A duplicate key
    in an object counts once, with its last value. Spark requires a session setting to allow
    duplicate keys, so this function enables it.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    dated_files = files.select(file_date().alias("file_date"), "file_text").dropna(
        subset="file_date"
    )
    parsed = parse_json_records(
        dated_files, "file_text", FeedType(VariantType(), VariantType())
    )

    def to_field_map(value: Column) -> Column:
        return value.try_cast("map<string, variant>")

    stops = try_variant_get("journey", f"$.{JOURNEY.json.names[-1]}", "array<variant>")
    journey_and_stops = concat(array("journey"), coalesce(stops, array()))
    objects = (
        parsed.select("file_date", explode("records").alias("journey"))
        .select("file_date", posexplode(journey_and_stops).alias("position", "value"))
        .select(
            "file_date",
            when(col("position") == 0, "journey").otherwise("stop").alias("level"),
            explode(array(to_field_map(col("value")))).alias("fields"),
        )
        .filter(col("fields").isNotNull())
    )
    # Count each object once: on its first field, or on the null row produced by an empty object.
    counts = (
        objects.select("file_date", "level", posexplode_outer("fields"))
        .groupBy("file_date", "level", col("key").alias("field_name"))
        .agg(
            count("*").alias("present"),
            count_if(col("value").isNull() | is_variant_null("value")).alias(
                "null_values"
            ),
            count_if(coalesce_to_zero("pos") == 0).alias("objects"),
        )
    )
    total_objects = F.sum("objects").over(Window.partitionBy("file_date", "level"))
    first_seen = F.min("file_date").over(Window.partitionBy("level", "field_name"))
    return (
        counts.withColumn("absent", total_objects - col("present"))
        .filter(col("field_name").isNotNull())
        .withColumn("first_seen", first_seen)
        .drop("objects")
    )
