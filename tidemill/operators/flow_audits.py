"""Audits of the CDC-to-topic pipeline: lost or altered messages, and idle periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.dates import SECONDS_PER_DAY, utc_day
from tidemill.operators.changes import is_delete, filter_row_changes
from tidemill.operators.joins import broadcast_if_small
from tidemill.operators.json_messages import decode_rows, is_tombstone, message_key
from tidemill.operators.topic_log import TOPIC_PARTITION_KEY
from tidemill.runtime import materialize, union_all
from tidemill.schema import Table

_IDLE_PERIOD_COLUMNS = (*TOPIC_PARTITION_KEY, "silent_from", "silent_until", "is_open")


def find_delivery_mismatches(
    events: DataFrame, messages: DataFrame, table: Table
) -> DataFrame:
    """Return a table's keys whose change events and JSON messages differ in payload or count, ignoring order.

    Changes with no matching message count as `missing`, surplus matching messages as `repeated`, and
    messages that match no change as `unexplained`. The two sides are unioned and aggregated, not joined.
    """

    def build_payload(is_deleted: Column, values: list[Column]) -> Column:
        fields = [
            value.alias(name) for name, value in zip(table.columns, values, strict=True)
        ]
        return F.when(~is_deleted, F.struct(*fields)).alias("content")

    change_payload = build_payload(
        is_delete(), [F.col("row_after")[name] for name in table.columns]
    )
    changes = (
        filter_row_changes(events, [table])
        .select("change_seq", "row_key", change_payload)
        .distinct()
    )
    values = [
        F.unix_date(name) if name in table.date_columns else F.col(name)
        for name in table.columns
    ]
    extra_columns = [
        message_key(table).alias("row_key"),
        is_tombstone().alias("is_deleted"),
    ]
    decoded_messages = decode_rows(messages, table, extra_columns).select(
        F.coalesce("row_key", table.key).alias("row_key"),
        build_payload(F.col("is_deleted"), values),
    )

    expected, actual = F.col("made"), F.col("seen")
    return (
        union_all([changes, decoded_messages])
        .groupBy("row_key", "content")
        .agg(
            F.count("change_seq").alias("made"),
            F.count_if(F.col("change_seq").isNull()).alias("seen"),
        )
        .groupBy("row_key")
        .agg(
            F.sum(expected).alias("change_count"),
            F.sum(actual).alias("message_count"),
            F.sum(F.when(expected > actual, expected - actual).otherwise(0)).alias(
                "missing"
            ),
            F.sum(F.when(expected == 0, actual).otherwise(0)).alias("unexplained"),
            F.sum(
                F.when(
                    (expected > 0) & (actual > expected), actual - expected
                ).otherwise(0)
            ).alias("repeated"),
        )
        .where("missing + unexplained + repeated > 0")
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def find_idle_periods(messages: DataFrame) -> DataFrame:
    """Return periods when a topic partition was idle for over 24 hours, with the topic's traffic during each.

    A trailing period is flagged `is_open` and ends at the latest message across all topics. An idle period always
    spans multiple days, so it is detected from daily aggregates. Only its first and last day need individual messages.
    """
    message_times = messages.select(
        *TOPIC_PARTITION_KEY, "msg_time", F.unix_date(utc_day("msg_time")).alias("day")
    )
    aggregations = (
        F.min("msg_time").alias("msg_time"),
        F.max("msg_time").alias("latest"),
        F.count("*").alias("messages"),
    )
    daily_stats = materialize(
        message_times.groupBy(*TOPIC_PARTITION_KEY, "day").agg(*aggregations),
        "message-days",
    )

    next_message_time = F.lead("msg_time").over(
        Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy("day")
    )
    gap_end = F.coalesce("resumed", daily_stats.agg(F.max("latest")).scalar())
    gaps = (
        daily_stats.withColumn("resumed", next_message_time)
        .select(*TOPIC_PARTITION_KEY, "latest", gap_end, F.col("resumed").isNull())
        .toDF(*_IDLE_PERIOD_COLUMNS)
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    first_day, last_day = (
        F.unix_date(utc_day(column)) for column in ("silent_from", "silent_until")
    )
    gaps_by_day = gaps.where(gap_micros > SECONDS_PER_DAY * 10**6).withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    idle_days = materialize(
        gaps_by_day.withColumn("is_edge", F.col("day").isin(first_day, last_day)),
        "silent-days",
    )
    boundary_days = idle_days.where("is_edge")

    def find_traffic_during_gaps(traffic: DataFrame, gap_days: DataFrame) -> DataFrame:
        same_day_traffic = traffic.withColumnRenamed("msg_partition", "other").join(
            gap_days, ["topic", "day"]
        )
        return same_day_traffic.where(
            "silent_from < msg_time AND msg_time < silent_until"
        )

    full_day_traffic = find_traffic_during_gaps(
        daily_stats, idle_days.where("NOT is_edge")
    )
    boundary_traffic = find_traffic_during_gaps(
        message_times.withColumn("messages", F.lit(1)),
        broadcast_if_small(boundary_days, boundary_days.count()),
    )
    return (
        union_all([full_day_traffic, boundary_traffic, boundary_days])
        .groupBy(*_IDLE_PERIOD_COLUMNS)
        .agg(F.zeroifnull(F.sum("messages")), F.count_distinct("other"))
        .toDF(*_IDLE_PERIOD_COLUMNS, "other_messages", "active_partitions")
    )
