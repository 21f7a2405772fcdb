"""Parse position reports from the push feed and measure message loss and redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    size,
    try_subtract,
    when,
)

from stopclock.functions.clock import parse_instant
from stopclock.operators.positions import flat_reports
from stopclock.schemas import POSITION_OBJECT
from stopclock.sources.json_feeds import parse_json_records


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each ``payload`` into position columns and flag valid reports with ``is_report``.

    A valid report is a single complete, well-typed object with a train number and valid timestamp.
    """
    wrapped = deliveries.withColumn("as_list", concat(lit("["), "payload", lit("]")))
    position = when(size("records") == 1, get("records", 0))
    return (
        parse_json_records(wrapped, "as_list", POSITION_OBJECT)
        .select(*deliveries.columns, inline(array(position)))
        .transform(flat_reports)
        .withColumn("observed_at", parse_instant("observed_at"))
        .withColumn(
            "is_report", expr("train_number IS NOT NULL AND observed_at IS NOT NULL")
        )
    )


def compute_channel_health(deliveries: DataFrame) -> DataFrame:
    """Count dropped connections and redelivered, missed and invalid messages per channel.

    A truncated message counts as a valid report if another connection delivered it intact.
    """
    connection_no = col("connection_no")
    message_seq = col("message_seq")
    messages = (
        parse_deliveries(deliveries)
        .groupBy("channel_id", message_seq)
        .agg(
            F.max(connection_no).alias("connection_no"),
            (F.min(connection_no) < F.max(connection_no)).alias("is_redelivered"),
            bool_or("is_report").alias("is_report"),
        )
    )
    return messages.groupBy("channel_id").agg(
        (F.max(connection_no) - 1).alias("drops"),
        count("*").alias("messages"),
        count_if("is_redelivered").alias("redelivered"),
        (try_subtract(F.max(message_seq), F.min(message_seq)) - count("*") + 1).alias(
            "missed"
        ),
        count_if(~col("is_report")).alias("without_report"),
    )
