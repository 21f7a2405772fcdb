"""Live page job: poll the feed service and persist the board and map views."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, map_from_arrays, when

from stopclock.functions.clock import time_slot
from stopclock.operators.live_page import build_live_views
from stopclock.schemas import LIVE_RECORDS, POLL_KEY
from stopclock.session import checkpoint, checkpoint_concurrently, run_concurrently
from stopclock.sources import layout
from stopclock.sources.json_feeds import parse_json_records
from stopclock.sources.service import JOURNEYS_RESOURCE, SNAPSHOT_RESOURCES, FeedService
from stopclock.sources.transport import LANDED
from stopclock.sources.warehouse import Warehouse, get_partition_values

UNREADABLE = "unreadable"

# Polls are partitioned into time slots of this length, so a new poll rewrites only its partition.
_SLOT_SECONDS = 300


def refresh_live_views(
    warehouse: Warehouse,
    service: FeedService,
    polls: DataFrame,
    service_date: date,
    station_names: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run each poll (``feed_id``, ``polled_at``) and return its stored views, keyed by name.

    Missing, rejected or unparseable responses are treated as empty and recorded in the
    ``failures`` view. Results are upserted, so rerunning a poll replaces only its own rows.
    """
    slot = time_slot("polled_at", _SLOT_SECONDS)
    polls = checkpoint(polls.select(*POLL_KEY).distinct())
    responses = _fetch_responses(service, polls, service_date)
    reason = when(col("outcome") == LANDED, UNREADABLE).otherwise(col("outcome"))
    failures = (
        df.filter(col("records").isNull()).select(
            *POLL_KEY, "endpoint", reason.alias("reason")
        )
        for df in responses.values()
    )
    views = build_live_views(responses, station_names) | {
        "failures": reduce(DataFrame.union, failures)
    }
    slots = get_partition_values(polls, slot)

    def upsert_view(name: str) -> DataFrame:
        view_df = views[name].withColumn("poll_slot", slot)
        stored_df = (
            warehouse[layout.LIVE_VIEWS[name]].upsert(view_df, slots, polls).read(slots)
        )
        return stored_df.join(polls, list(POLL_KEY), "left_semi").drop("poll_slot")

    writes = [partial(upsert_view, name) for name in views]
    return dict(zip(views, run_concurrently(warehouse.spark, *writes)))


def _fetch_responses(
    service: FeedService, polls: DataFrame, service_date: date
) -> dict[str, DataFrame]:
    """Fetch each poll's ``outcome`` and parsed ``records``, keyed by endpoint."""
    resources = SNAPSHOT_RESOURCES | {"today": f"{JOURNEYS_RESOURCE}{service_date}"}
    resource_map = map_from_arrays(lit(list(resources)), lit(list(resources.values())))
    requests = polls.select("*", explode(resource_map).alias("endpoint", "resource"))
    responses = service.fetch(requests, in_order=False).select(
        *POLL_KEY, "endpoint", "outcome", "body"
    )
    parsed = (
        parse_json_records(
            responses.filter(col("endpoint") == endpoint), "body", schema
        )
        for endpoint, schema in LIVE_RECORDS.items()
    )
    return dict(zip(LIVE_RECORDS, checkpoint_concurrently(*parsed)))
