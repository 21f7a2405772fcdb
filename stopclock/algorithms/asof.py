"""As-of join: match each event to the latest fact at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    last,
    lit,
    max_by,
    struct,
    when,
)

from stopclock.functions.clock import add_seconds, time_slot

SLOT_SECONDS = 900


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    event_time_col: str,
    fact_time_col: str,
    max_age_seconds: int | None = None,
) -> DataFrame:
    """Join each event to the latest fact with the same key at or before ``event_time_col``.

    Returns one row per event, with null fact columns if no fact matches or the latest is older
    than ``max_age_seconds``. Null keys never match. Facts must be unique by key and time.

    Instead of a range join, both sides are unioned and sorted, and facts are forward-filled. The
    window is partitioned by key and time slot to spread a hot key over many tasks, and each slot
    is seeded with the latest earlier fact it may need.
    """
    slot_seconds = max_age_seconds or SLOT_SECONDS
    value_cols = [
        name for name in facts.columns if name not in (*join_keys, fact_time_col)
    ]
    event_rows = events.withColumns(
        {"_slot": time_slot(event_time_col, slot_seconds), "_is_event": lit(True)}
    )
    fact_rows = facts.dropna(subset=[*join_keys, fact_time_col]).select(
        *join_keys,
        time_slot(fact_time_col, slot_seconds).alias("_slot"),
        struct(fact_time_col, *value_cols).alias("_fact"),
    )

    seed_facts = fact_rows.groupBy(*join_keys, (col("_slot") + 1).alias("_slot")).agg(
        max_by("_fact", f"_fact.{fact_time_col}").alias("_fact")
    )
    if max_age_seconds is None:
        seed_facts = _forward_fill_slots(
            seed_facts, event_rows.select(*join_keys, "_slot").distinct(), join_keys
        )

    fill_window = (
        Window.partitionBy(*join_keys, "_slot")
        .orderBy(
            coalesce(event_time_col, f"_fact.{fact_time_col}"),
            asc_nulls_first("_is_event"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        event_rows.unionByName(
            fact_rows.unionByName(seed_facts), allowMissingColumns=True
        )
        .withColumn("_fact", last("_fact", ignorenulls=True).over(fill_window))
        .filter("_is_event")
    )
    if max_age_seconds is not None:
        is_recent = col(event_time_col) <= add_seconds(
            f"_fact.{fact_time_col}", max_age_seconds
        )
        matched = matched.withColumn("_fact", when(is_recent, col("_fact")))
    return matched.select(*events.columns, "_fact.*")


def _forward_fill_slots(
    seed_facts: DataFrame, slots: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the latest seed fact for each of ``slots``, forward-filling across empty slots."""
    running_window = Window.partitionBy(*join_keys).orderBy("_slot")
    return (
        slots.withColumn("_wanted", lit(True))
        .unionByName(seed_facts, allowMissingColumns=True)
        .withColumn("_fact", F.max("_fact").over(running_window))
        .filter(col("_wanted") & col("_fact").isNotNull())
        .drop("_wanted")
    )
