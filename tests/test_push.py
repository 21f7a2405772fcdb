"""Tests the push feed subscriber against a broker that disconnects and redelivers messages."""

import json
import sys
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from stopclock.cli import main
from stopclock.sources import layout
from stopclock.sources.push import PushFeed, read_range, stream_messages
from stopclock.streaming.batches import start
from stopclock.streaming.positions import store_pushed_reports
from tests.builders import DAY
from tests.comparing import values


def make_flaky_feed(
    channels: dict[int, list[str]], per_connection: int = 3
) -> PushFeed:
    """Build a feed whose connections redeliver one message and fail after `per_connection`."""

    def retained() -> dict[int, tuple[int, int]]:
        return {
            channel: (0, len(messages) - 1) for channel, messages in channels.items()
        }

    def subscribe(channel: int, after: int):
        yield from list(enumerate(channels[channel]))[max(after, 0) :][:per_connection]
        raise ConnectionError

    return SimpleNamespace(retained=retained, subscribe=subscribe)


def test_read_range_yields_each_message_once_across_reconnects():
    feed = make_flaky_feed({1: list("abcdefghij")})
    messages = read_range(feed, 1, after=1, through=8, backoff_seconds=0)
    assert "".join(payload for _, payload in messages) == "cdefghi"


def test_read_range_raises_when_channel_delivers_nothing():
    feed = make_flaky_feed({7: ["a"]}, per_connection=0)
    with pytest.raises(ConnectionError, match="channel 7"):
        list(read_range(feed, 7, after=-1, through=0, backoff_seconds=0))


def test_backlog_is_split_across_partitions(spark, warehouse):
    messages_df = stream_messages(
        spark, make_flaky_feed({1: list("abcdefghij")}), 0, messages_per_task=4
    )
    partition_sizes = []

    def record_partition_sizes(batch_df, batch_id):
        partition_sizes.extend(
            values(batch_df.groupBy(spark_partition_id()).count(), "count")
        )

    start(warehouse, "count", messages_df, record_partition_sizes).awaitTermination()
    assert partition_sizes == [2, 4, 4]


def test_restarted_subscription_resumes_from_checkpoint(spark, warehouse, monkeypatch):
    def make_messages(*train_numbers: int) -> list[str]:
        return [
            json.dumps({"trainNumber": n, "timestamp": f"{DAY}T12:00:00Z"})
            for n in train_numbers
        ]

    initial_channels = {1: make_messages(1, 2, 3, 4)}
    updated_channels = {
        1: make_messages(1, 2, 3, 4, 5),
        2: [*make_messages(6), "no report"],
    }
    monkeypatch.setitem(
        sys.modules,
        "broker",
        SimpleNamespace(client=lambda: make_flaky_feed(initial_channels)),
    )
    assert main(["subscribe", "--warehouse", warehouse.root, "broker:client"]) == 0
    assert warehouse[layout.PUSHED_POSITIONS].read().count() == 4

    messages_df = stream_messages(spark, make_flaky_feed(updated_channels))
    subscription = store_pushed_reports(warehouse, messages_df, "100 milliseconds")
    subscription.processAllAvailable()
    subscription.stop()
    stored_rows = values(
        warehouse[layout.PUSHED_POSITIONS].read(), "train_number", "event_day"
    )
    assert stored_rows == [(train_number, DAY) for train_number in range(1, 7)]
    assert values(warehouse[layout.UNREADABLE_MESSAGES].read(), "payload") == [
        "no report"
    ]
