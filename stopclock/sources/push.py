"""Streaming data source for a push feed. Executors read it and resume after disconnects."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

MAX_RECONNECTS = 6
MESSAGES_PER_TASK = 500_000

_MESSAGE_SCHEMA = "channel_id long, message_seq long, payload string"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"channel_id": pa.int64(), "message_seq": pa.int64(), "payload": pa.string()}
)
_MESSAGES_PER_BATCH = 10_000


class PushFeed(Protocol):
    """A broker that assigns increasing sequence numbers per channel and retains recent messages.

    Implementations are sent to the executors, so they must be picklable and connect lazily.
    """

    def retained(self) -> dict[int, tuple[int, int]]:
        """Return the earliest and latest retained sequence numbers of each non-empty channel."""

    def subscribe(self, channel: int, after: int) -> Iterator[tuple[int, str]]:
        """Yield (sequence, payload) pairs after ``after``. Raise ConnectionError on disconnect."""


def stream_messages(
    spark: SparkSession,
    feed: PushFeed,
    backoff_seconds: float = 0.5,
    messages_per_task: int = MESSAGES_PER_TASK,
) -> DataFrame:
    """Return the feed as a stream of ``channel_id``, ``message_seq`` and ``payload``.

    Sequence numbers are the stream's offsets, so a task retry or restart replays the same messages
    without skipping any. Each channel's backlog is split into offset ranges, one per task.
    """
    source_name = f"push_feed_{uuid.uuid4().hex}"

    class PushFeedDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return _MESSAGE_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _ChannelReader(feed, backoff_seconds, messages_per_task)

    spark.dataSource.register(PushFeedDataSource)
    return spark.readStream.format(source_name).load()


def read_range(
    feed: PushFeed, channel: int, after: int, through: int, backoff_seconds: float
) -> Iterator[tuple[int, str]]:
    """Yield each message in ``(after, through]`` once, reconnecting from the last one received.

    Connections that deliver no new messages are retried with exponential backoff. Raises
    ConnectionError after ``MAX_RECONNECTS`` consecutive retries without progress.
    """
    failed_attempts = 0
    while failed_attempts <= MAX_RECONNECTS:
        time.sleep(backoff_seconds * (2**failed_attempts - 1))
        failed_attempts += 1
        try:
            for sequence, message in feed.subscribe(channel, after):
                if after < sequence <= through:
                    yield sequence, message
                    after, failed_attempts = sequence, 0
                if sequence >= through:
                    return
        except ConnectionError:
            continue
    raise ConnectionError(f"channel {channel} stays silent after message {after}")


class _ChannelReader(DataSourceStreamReader):
    def __init__(self, feed: PushFeed, backoff_seconds: float, messages_per_task: int):
        self._feed = feed
        self._backoff_seconds = backoff_seconds
        self._messages_per_task = messages_per_task

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {
            str(channel): bounds
            for channel, bounds in sorted(self._feed.retained().items())
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        ranges = []
        for channel, (earliest, latest) in end.items():
            last_read_offset = start[channel][1] if channel in start else earliest - 1
            for after in range(last_read_offset, latest, self._messages_per_task):
                ranges.append(
                    (int(channel), after, min(after + self._messages_per_task, latest))
                )
        return list(map(InputPartition, ranges))

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        channel, after, through = partition.value
        messages = read_range(
            self._feed, channel, after, through, self._backoff_seconds
        )
        while batch := list(islice(messages, _MESSAGES_PER_BATCH)):
            yield pa.record_batch(
                [[channel] * len(batch), *zip(*batch)], schema=_MESSAGE_ARROW_SCHEMA
            )
