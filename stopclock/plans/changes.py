"""Change log of the departure dates that conversions have modified in bronze.

Each downstream stage checkpoints its offset in the log. A routine run reprocesses only the dates
between that offset and the upstream stage's, regardless of which job converted them or where a
previous run stopped.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from stopclock.sources.warehouse import Days, JobCheckpoint, Warehouse

LAYER_STAGES = ("bronze", "star", "silver", "gold", "checks")


class Backlog(NamedTuple):
    """The ``days`` a stage has yet to process. None means all days, as the stage has never run."""

    days: list[date] | None
    progress: JobCheckpoint
    through: int

    def clear(self) -> None:
        """Mark the backlog as processed by advancing the stage's checkpoint."""
        self.progress.advance(self.through)


def record_changed_days(warehouse: Warehouse, days: Days) -> None:
    """Add departure dates to the change log. Call before modifying them, in case the job fails."""
    change_log = _get_stage_progress(warehouse, LAYER_STAGES[0])
    if days:
        change_log.advance((change_log.reached() or 0) + 1, sorted(map(str, days)))


def get_backlog(warehouse: Warehouse, stage: str) -> Backlog:
    """Return the dates that the upstream stage has processed but ``stage`` has not."""
    change_log = _get_stage_progress(warehouse, LAYER_STAGES[0])
    progress = _get_stage_progress(warehouse, stage)
    upstream_offset = (
        _get_stage_progress(
            warehouse, LAYER_STAGES[LAYER_STAGES.index(stage) - 1]
        ).reached()
        or 0
    )
    stage_offset = progress.reached()
    if stage_offset is None:
        return Backlog(None, progress, upstream_offset)
    days = {
        day
        for offset in range(stage_offset + 1, upstream_offset + 1)
        for day in change_log.note(offset)
    }
    return Backlog(sorted(map(date.fromisoformat, days)), progress, upstream_offset)


def _get_stage_progress(warehouse: Warehouse, stage: str) -> JobCheckpoint:
    return warehouse.progress(f"refresh_{stage}")
