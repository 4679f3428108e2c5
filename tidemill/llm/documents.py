"""Shared helpers for reading, sampling and filtering DataFrames with `doc_id` and `text` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import broadcast_if_small

_HASH_RANGE = 1 << 62


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to binary for Python workers, since Arrow strings must not contain invalid UTF-8."""
    return text_or_empty(text).cast("binary")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes(F.col("text")).alias("text")
    )


def document_key(documents: DataFrame) -> Column:
    """Build a (`doc_id`, `text_hash`) struct key that distinguishes documents even with null or duplicate ids."""
    text_hash = F.xxhash64(to_utf8_bytes(documents["text"]))
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `semi` or `anti` join against the `key` column of a materialized DataFrame.

    Document text is shuffled only if `keys` is too large to broadcast.
    """
    keys = broadcast_if_small(keys.select("key"), keys.count())
    return documents.join(keys, document_key(documents) == keys["key"], how)


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest `sample_key` hashes, independent of partitioning.

    A prefilter oversamples slightly so that the cost of the final sort does not grow with the input.
    """
    key_hash = F.pmod(F.xxhash64(sample_key), F.lit(_HASH_RANGE))
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
