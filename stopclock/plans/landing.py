"""Jobs that land polled journeys and snapshot feeds as JSON without data loss."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, explode, inline, lit, map_from_arrays

from stopclock.functions.clock import local_date
from stopclock.schemas import SNAPSHOT_RECORDS
from stopclock.session import checkpoint, run_concurrently
from stopclock.sources import layout
from stopclock.sources.json_feeds import parse_json_records
from stopclock.sources.service import SNAPSHOT_RESOURCES, FeedService
from stopclock.sources.warehouse import Table, Warehouse, get_partition_values

log = logging.getLogger(__name__)

# The board still works without cause names, so failures in these feeds are not fatal.
OPTIONAL_FEEDS = ("cause_categories", "cause_details")


class FeedError(RuntimeError):
    """Raised when a feed required by the live views returns no readable response."""


def land_journeys(warehouse: Warehouse, journeys: DataFrame) -> Table:
    """Land polled documents partitioned by local poll date, overwriting the affected partitions."""
    with_feed_date = journeys.withColumn("feed_date", local_date("fetched_at"))
    return warehouse[layout.LANDED_JOURNEYS].replace_parts(
        with_feed_date, get_partition_values(with_feed_date, "feed_date")
    )


def fetch_snapshots(
    service: FeedService,
    feeds: DataFrame,
    feed_names: Collection[str] = tuple(SNAPSHOT_RECORDS),
) -> DataFrame:
    """Fetch the snapshot feeds from each ``feed_id`` and return pages for ``land_snapshots``."""
    resources = [SNAPSHOT_RESOURCES[name] for name in feed_names]
    resource_by_feed = map_from_arrays(lit(list(feed_names)), lit(resources))
    feed_ids = feeds.select("feed_id").distinct()
    requests = feed_ids.select(
        "feed_id", explode(resource_by_feed).alias("feed", "resource")
    )
    return service.fetch(requests, in_order=False).select("feed", "body")


def land_snapshots(
    warehouse: Warehouse,
    pages: DataFrame,
    feed_names: Collection[str] = tuple(SNAPSHOT_RECORDS),
) -> dict[str, DataFrame]:
    """Overwrite each feed's snapshot, then read the snapshots back and return them keyed by feed.

    Each page has a ``feed`` and a ``body`` containing a JSON array of records. A feed fails if it
    has no pages or any page is unreadable. A failed cause feed is written as empty; any other keeps
    its previous snapshot and raises ``FeedError`` after the remaining feeds have landed.
    """
    tasks = [partial(_land_snapshot, warehouse, pages, feed) for feed in feed_names]
    return dict(zip(feed_names, run_concurrently(warehouse.spark, *tasks)))


def _land_snapshot(warehouse: Warehouse, pages: DataFrame, feed: str) -> DataFrame:
    feed_pages = pages.filter(col("feed") == feed).select("body")
    parsed = checkpoint(parse_json_records(feed_pages, "body", SNAPSHOT_RECORDS[feed]))
    records = parsed.select(inline("records"))
    if not parsed.agg(bool_and(col("records").isNotNull())).first()[0]:
        if feed not in OPTIONAL_FEEDS:
            raise FeedError(f"the {feed} feed gave no readable snapshot")
        log.warning("the %s feed failed; its causes will go unnamed", feed)
        records = records.limit(0)
    return warehouse[layout.SNAPSHOTS[feed]].replace(records).read()
