"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from stopclock.llm import tiles


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def small_tiles(monkeypatch, setting):
    """Lower size limits so a few dozen rows form a hot bucket and tiles span Arrow batches."""
    monkeypatch.setattr(tiles, "MIN_BLOCK_ROWS", 8)
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", 16)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
