"""Resolve delay cause names and aggregate delay by cause."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    size,
    when,
)

from stopclock.algorithms.ranking import with_rank
from stopclock.functions.clock import local_hour
from stopclock.functions.columns import null_if_empty, coalesce_to_empty
from stopclock.functions.timetable import first_element
from stopclock.operators.journeys import (
    LOAD_KEY,
    ROUTE_KEY,
    is_route_row,
    measured_delay,
    build_route_end_aggregates,
    summarise_journeys,
)
from stopclock.schemas import CAUSE, JOURNEY_KEY, get_lookup_join_key
from stopclock.session import checkpoint


class CauseNames(NamedTuple):
    """The two lookup tables that map cause codes to names. Either may be empty."""

    categories: DataFrame
    details: DataFrame


def with_cause_name(df: DataFrame, lookups: CauseNames) -> DataFrame:
    """Add ``cause_name``: the detailed name, falling back to the category name and then ''.

    Requires both cause code columns. ``resolved_by`` is the source: 'detail', 'category' or 'none'.
    """
    detail = null_if_empty("detailed_category_name")
    category = null_if_empty("category_name")
    source = when(detail.isNotNull(), "detail").when(category.isNotNull(), "category")
    return (
        df.join(
            lookups.details,
            get_lookup_join_key(lookups.details, "detailed_category_code"),
            "left",
        )
        .join(
            lookups.categories,
            get_lookup_join_key(lookups.categories, "category_code"),
            "left",
        )
        .select(
            *df.columns,
            coalesce_to_empty(detail, category).alias("cause_name"),
            source.otherwise("none").alias("resolved_by"),
        )
    )


def dim_cause(stops: DataFrame, lookups: CauseNames) -> DataFrame:
    """Build the cause dimension: each code pair in use, with its name and mention counts.

    ``first_mentions`` counts the stops that list the pair as their first cause.
    """
    code_cols = CAUSE.table.names
    mention_counts = (
        stops.select(posexplode("causes").alias("position", "cause"))
        .select("position", "cause.*")
        .groupBy(code_cols)
        .agg(
            count("*").alias("mentions"),
            count_if(col("position") == 0).alias("first_mentions"),
        )
    )
    return with_cause_name(mention_counts, lookups).select(
        *code_cols, "cause_name", "resolved_by", "mentions", "first_mentions"
    )


def delay_by_cause(archive: DataFrame, lookups: CauseNames) -> DataFrame:
    """Sum delay by primary cause, route and local hour; ``cause_rank`` 1 has the largest total."""
    delayed_stops = (
        archive.filter(is_route_row() & (measured_delay() > 0) & (size("causes") > 0))
        .withColumns(
            {"cause": first_element("causes"), "local_hour": local_hour("actual_time")}
        )
        .select(*LOAD_KEY, "stop_seq", "cause.*", "difference_minutes", "local_hour")
        .distinct()
    )
    latest_stops = delayed_stops.join(
        summarise_journeys(archive, **build_route_end_aggregates()), list(LOAD_KEY)
    )
    delay_metrics = checkpoint(
        with_cause_name(latest_stops, lookups)
        .groupBy("cause_name", *ROUTE_KEY, "local_hour")
        .agg(
            count("*").alias("delayed_stops"),
            count_distinct(*JOURNEY_KEY).alias("journey_count"),
            F.sum("difference_minutes").alias("delay_minutes"),
        )
    )
    totals = delay_metrics.groupBy("cause_name").agg(
        F.sum("delay_minutes").alias("total")
    )
    ranks = with_rank(totals, "cause_rank", [], [desc("total"), "cause_name"])
    return delay_metrics.join(ranks.drop("total"), "cause_name")
