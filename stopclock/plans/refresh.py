"""Entry point for the batch pipeline: fetch, bronze, star, silver, gold and checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc

from stopclock.algorithms.ranking import first_per_key
from stopclock.functions.columns import ColumnOrName
from stopclock.operators.checks import Verdict
from stopclock.operators.stops import FILE_ORDER
from stopclock.plans import bronze, changes, fetch, layers, quality
from stopclock.rules import DAYS_BACK
from stopclock.session import run_concurrently
from stopclock.sources import layout
from stopclock.sources.service import FeedService
from stopclock.sources.transport import CONNECTION_ERROR
from stopclock.sources.warehouse import Days, Warehouse

log = logging.getLogger(__name__)

STAGES = ("fetch", *changes.LAYER_STAGES)


@dataclass
class RunVerdict:
    """Result of a pipeline run: the feed connection error count and the check results, if any."""

    lost_connections: int = 0
    checks: Verdict | None = None

    @property
    def checks_passed(self) -> bool:
        """Whether no check failed."""
        return self.checks is None or self.checks.passed

    @property
    def passed(self) -> bool:
        """Whether the run had no connection errors and no failed checks."""
        return self.checks_passed and not self.lost_connections

    def __str__(self) -> str:
        return f"lost connections: {self.lost_connections}; {self.checks or 'no checks were run'}"


def refresh(
    warehouse: Warehouse,
    service: FeedService,
    feeds: DataFrame,
    as_of: datetime,
    days_back: int = DAYS_BACK,
    stations: DataFrame | None = None,
    only: str | None = None,
    start_at: str = STAGES[0],
    recent_only: bool = False,
) -> RunVerdict:
    """Run the pipeline from the ``start_at`` stage, or run the single stage named by ``only``.

    Each stage reads only the previous stage's persisted output. A failing stage raises and aborts
    the run, which can be resumed from that stage. Connection errors mark the run as failed without
    aborting it, so landed files are still processed. ``stations`` overrides the feeds' station lists.

    Every layer is fully refreshed by default. With ``recent_only``, the run is incremental: it
    processes only files staged since the last conversion and the departure dates they contain or
    previously contained. This produces the same tables and is the usual mode for a long history.
    """
    if (only or start_at) not in STAGES:
        raise ValueError(
            f"unknown stage {only or start_at!r}; the stages are {', '.join(STAGES)}"
        )
    result = RunVerdict()
    for stage in [only] if only else STAGES[STAGES.index(start_at) :]:
        log.info("stage %s begins", stage)
        if stage == "fetch":
            result.lost_connections = _fetch(
                warehouse, service, feeds, as_of, days_back
            )
        elif stage == "bronze":
            _convert_staging(warehouse, recent_only)
        else:
            backlog = changes.get_backlog(warehouse, stage)
            days = backlog.days if recent_only else None
            match stage:
                case "star":
                    _load_star(warehouse, stations, days)
                case "silver":
                    layers.publish_silver(warehouse, days=days)
                case "gold":
                    layers.publish_gold(warehouse, days)
                case "checks":
                    result.checks = quality.check_warehouse(warehouse, days)
            # Keep the backlog if a check fails, so its dates are rechecked until they pass.
            if result.checks_passed:
                backlog.clear()
    log.log(logging.INFO if result.passed else logging.ERROR, "%s", result)
    return result


def _fetch(
    warehouse: Warehouse,
    service: FeedService,
    feeds: DataFrame,
    as_of: datetime,
    days_back: int,
) -> int:
    report = fetch.refresh_staging(warehouse, service, feeds, as_of, days_back)
    stored_report = warehouse[layout.FETCH_REPORT].replace(report).read()
    status_counts = _count_by_status(stored_report, coalesce("outcome", "state"))
    log.info("wanted files: %s", status_counts)
    return status_counts.get(CONNECTION_ERROR, 0)


def _convert_staging(warehouse: Warehouse, recent_only: bool) -> None:
    if recent_only:
        if not bronze.convert_new_files(warehouse):
            return
    else:
        files = warehouse[layout.STAGED_FILES].read()
        run_concurrently(
            warehouse.spark,
            lambda: bronze.convert_journey_files(warehouse, files),
            lambda: bronze.convert_station_files(warehouse, files),
        )
    log.info(
        "staged files: %s",
        _count_by_status(warehouse[layout.JOURNEY_FILE_REPORT].read(), "status"),
    )


def _load_star(
    warehouse: Warehouse, stations: DataFrame | None, days: Days | None
) -> None:
    stations_table = warehouse[layout.BRONZE_STATIONS]
    if stations is None and stations_table.exists():
        # A station can appear in several feeds. Deduplicate by keeping the last record, as for stops.
        bronze_stations = stations_table.read().dropna(subset="station_code")
        stations = first_per_key(
            bronze_stations, ["station_code"], [desc("feed_id"), desc("entry_seq")]
        )
    layers.load_star(
        warehouse, bronze.read_bronze_stops(warehouse, days), stations, FILE_ORDER, days
    )


def _count_by_status(report: DataFrame, status: ColumnOrName) -> dict[str, int]:
    return dict(report.groupBy(status).count().collect())
