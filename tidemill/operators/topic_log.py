"""Topic log maintenance and monitoring. Messages are never decoded, so any encoding is supported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.json_messages import is_tombstone
from tidemill.operators.ordering import OrderedRows
from tidemill.sources.topics import MESSAGE_COLUMNS

TOPIC_PARTITION_KEY = ("topic", "msg_partition")


def hex_encode_messages(messages: DataFrame) -> DataFrame:
    """Encode message keys and values as upper-case hexadecimal."""
    return messages.select(
        *TOPIC_PARTITION_KEY,
        "msg_offset",
        "msg_time",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def compact(messages: DataFrame) -> DataFrame:
    """Keep the latest message per key and partition, unless it is a tombstone, and add a `superseded` count.

    Keys are compared as raw bytes. Messages with a null key supersede nothing and are always retained.
    """
    has_null_key = F.col("msg_key").isNull()
    latest_message = F.max_by(
        F.struct("msg_value", "msg_offset", "msg_time"), "msg_offset"
    )
    return (
        # Group by the hash first so that the sort rarely has to compare common key prefixes.
        messages.groupBy(
            F.xxhash64("msg_key", *TOPIC_PARTITION_KEY),
            "msg_key",
            *TOPIC_PARTITION_KEY,
            F.when(has_null_key, F.col("msg_offset")),
        )
        .agg(latest_message.alias("newest"), (F.count("*") - 1).alias("superseded"))
        .select("msg_key", *TOPIC_PARTITION_KEY, "newest.*", "superseded")
        .where(has_null_key | ~is_tombstone())
        .select(*MESSAGE_COLUMNS, "superseded")
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report message counts, offset gaps and duplicate counts per topic partition."""
    offsets = messages.select(*TOPIC_PARTITION_KEY, "msg_offset")
    gap = F.zeroifnull(F.col("msg_offset") - F.col("previous_offset") - 1)
    offset_stats = (
        OrderedRows.of(offsets, TOPIC_PARTITION_KEY, "msg_offset")
        .with_previous(previous_offset=F.col("msg_offset"))
        .rows.groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(gap > 0).alias("gap_count"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("longest_gap"),
        )
    )

    # Values can be large, so shuffle their SHA-256 digests instead.
    occurrences = F.col("count")
    message_stats = (
        messages.groupBy(
            *TOPIC_PARTITION_KEY,
            "msg_key",
            F.unhex(F.sha2("msg_value", 256)).alias("digest"),
        )
        .count()
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.sum(occurrences).alias("message_count"),
            F.sum(F.when(F.col("digest").isNull(), occurrences).otherwise(0)).alias(
                "tombstones"
            ),
            F.sum(occurrences - 1).alias("repeated_messages"),
        )
    )
    return message_stats.join(offset_stats, list(TOPIC_PARTITION_KEY)).select(
        *TOPIC_PARTITION_KEY,
        "message_count",
        "tombstones",
        *offset_stats.columns[len(TOPIC_PARTITION_KEY) :],
        "repeated_messages",
    )


def hot_keys(
    messages: DataFrame, min_share: float = 0.015, min_messages: int = 8
) -> DataFrame:
    """Find keys estimated to account for at least `min_share` of their partition's keyed messages.

    Shuffles one frequent-items sketch per partition instead of every key. The sketch is sized to
    keep the estimation error below a tenth of `min_share`.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.hex("msg_key"),
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    estimated_count = F.col("frequent.count")
    return (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(F.count("*").alias("partition_messages"), sketch.alias("frequent"))
        .withColumn("frequent", F.explode("frequent"))
        .where(
            estimated_count
            >= F.greatest(F.col("partition_messages") * min_share, F.lit(min_messages))
        )
        .select(
            *TOPIC_PARTITION_KEY,
            F.col("frequent.item").alias("key_hex"),
            "partition_messages",
            estimated_count.alias("message_estimate"),
        )
    )


def compute_throughput(
    messages: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count messages, tombstones and bytes per topic and sliding `window`.

    `window_duration` must be a multiple of `slide_duration`. Messages are pre-aggregated per slide
    interval, so only the partial aggregates are replicated across overlapping windows.
    """
    per_slide = messages.groupBy(
        "topic", F.window("msg_time", slide_duration)["start"].alias("slide_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(is_tombstone()).alias("tombstones"),
        F.sum(F.zeroifnull(F.length("msg_value"))).alias("value_bytes"),
    )
    return add_up_throughput(
        per_slide.withColumn(
            "window", F.window("slide_start", window_duration, slide_duration)
        )
    )


def add_up_throughput(figures: DataFrame) -> DataFrame:
    """Sum partial `compute_throughput` results by topic and window."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("message_count", "tombstones", "value_bytes")
    ]
    return figures.groupBy("topic", "window").agg(*sum_exprs)
