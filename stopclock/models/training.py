"""Shared utilities for the predictive models: date-based splits, fitting and persistence."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.session import checkpoint
from stopclock.sources.warehouse import Warehouse


def split_by_date(
    df: DataFrame, scoring_start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and scoring sets by date, to avoid leaking future data."""
    is_training = col("departure_date") < scoring_start_date
    return df.filter(is_training), df.filter(~is_training)


def fit_stages(stages: list, training_df: DataFrame) -> PipelineModel | None:
    """Fit a pipeline of ``stages``, or return None if the training data is empty.

    The optimiser makes many passes over the data. Checkpointing means that losing an executor
    costs one read rather than recomputing the full lineage.
    """
    training_df = checkpoint(training_df)
    return None if training_df.isEmpty() else Pipeline(stages=stages).fit(training_df)


class ModelStore:
    """Versioned storage for one model. Versions are immutable and committed once fully written."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._folder = warehouse.model_folder(name)
        self._completed = warehouse.progress(f"model_{name}")

    def save(self, model: PipelineModel | None) -> None:
        """Save a new version. If ``model`` is None, keep the current version."""
        if model:
            version = max(map(int, self._folder.names()), default=0) + 1
            model.save(f"{self._folder.path}/{version}")
            self._completed.advance(version)

    def load(self) -> PipelineModel | None:
        """Load the latest committed version, or return None if there is none."""
        version = self._completed.reached()
        return PipelineModel.load(f"{self._folder.path}/{version}") if version else None
