"""Detect benchmark contamination in documents with a prefix-filtered set join using only the DataFrame API.

Each window of a benchmark item is a set of positional word shingles. A document passage that is missing at most
`m` of them must contain one of the `m + 1` rarest, so only this prefix of the set is joined to the documents.
Candidates are checked to ensure the window fits within the document bounds, then verified word by word.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.documents import document_key, filter_by_keys, text_or_empty
from tidemill.runtime import materialize, union_all

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Distinct benchmark shingle hashes are split into buckets of about this size, with one corpus scan per bucket.
MAX_BROADCAST_SHINGLES = 1_000_000
# Shingles with more occurrences than this are salted across multiple tasks to mitigate skew.
ROWS_PER_SALT = 100_000


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark passage.

    Items are split into sliding windows of `window_words` words. A shorter item yields a single window, and an
    item with no words yields none. A window matches a document passage of the same length if the fraction of its
    shingles found at the same offsets is at least `min_containment`. A value of 1.0 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and min_containment must be above 0 and at most 1."
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of one of its shingles."""
        return self.window_words - self.shingle_words


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's `n_words`, matched `hit_spans`, matched word count `n_hit` and matched `item_ids`.

    Spans are zero-based, end-exclusive word ranges, merged when overlapping or adjacent. Item ids are sorted as
    strings. Null and empty texts have no words in either input. Duplicate documents each produce an output row,
    while duplicate items count once. An item with a null id produces hits but is omitted from `item_ids`.
    """
    word_counts, hits = _find_window_matches(documents, benchmark, config)
    span_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    spans = (
        hits.withColumn("is_new_span", is_new_span)
        .withColumn("span", F.count_if("is_new_span").over(span_window))
        .withColumn("item_id", F.explode_outer("item_ids"))
        .groupBy("key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    hit_summary = spans.groupBy("key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return word_counts.join(
        materialize(hit_summary, "contaminated"), "key", "left"
    ).select(
        "key.doc_id",
        F.col("n_words").cast("long"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    _, hits = _find_window_matches(documents, benchmark, config)
    return filter_by_keys(
        documents, materialize(hits.select("key").distinct(), "contaminated"), "anti"
    )


def extract_words(text: Column) -> Column:
    lowercased = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts (`key`, `n_words`) and window matches (`key`, `start`, `end`, `item_ids`)."""
    shingles = materialize(_window_shingles(benchmark, config), "benchmark-shingles")
    scanned = _scan(documents, shingles, config)
    occurrences = scanned.where(F.col("shingle").isNotNull())
    frequencies = materialize(
        occurrences.groupBy("shingle").agg(F.count("*").alias("frequency")),
        "shingle-counts",
    )

    # Round first so that floating-point error in a product such as 0.7 * 10 cannot require an extra shingle.
    min_matches = F.ceil(F.round(F.col("n_shingles") * config.min_containment, 9))
    rarity_window = Window.partitionBy("window").orderBy(
        F.zeroifnull("frequency"), "offset"
    )
    prefixes = (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarity_window))
        .where(
            (F.col("rarity") <= F.col("n_shingles") - min_matches + 1)
            & (F.col("frequency") > 0)
        )
    )

    length = F.size("window")
    start = F.col("position") - F.col("offset")
    within_bounds = (
        (F.col("n_words") >= length)
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )
    context_offset = F.least("position", F.lit(config.reach)) - F.col("offset")
    matched_positions = F.filter(
        F.sequence(F.lit(1), "n_shingles"),
        lambda pos: F.slice("context", context_offset + pos, "size")
        == F.slice("window", pos, "size"),
    )
    hits = (
        _join_salted(occurrences, prefixes, frequencies)
        .where(F.when(within_bounds, F.size(matched_positions) >= min_matches))
        .select("key", start.alias("start"), (start + length).alias("end"), "item_ids")
    )
    return scanned.where("is_head").select("key", "n_words"), hits.distinct()


def _window_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per distinct `window` and `offset`, where `shingle` hashes the `size` words at that offset."""
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_words(F.col("text")).alias("words")
    )
    length = F.least(F.size("words"), F.lit(config.window_words))
    windows = (
        items.where(length > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .groupBy(F.slice("words", "first", length).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        windows.withColumn(
            "size", F.least(F.size("window"), F.lit(config.shingle_words))
        )
        .withColumn("n_shingles", F.size("window") - F.col("size") + 1)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1)))
        .withColumn(
            "shingle", F.xxhash64(F.slice("window", F.col("offset") + 1, "size"))
        )
    )


def _scan(documents: DataFrame, shingles: DataFrame, config: MatchConfig) -> DataFrame:
    """Find each corpus `position` where a benchmark `shingle` starts, with the surrounding words as `context`.

    Other shingles cannot match and are filtered out during the scan. One `is_head` row per document is always kept.
    """
    n_distinct, sizes = shingles.agg(
        F.count_distinct("shingle"), F.sort_array(F.collect_set("size"))
    ).first()
    n_buckets, sizes = max(
        1, math.ceil(n_distinct / MAX_BROADCAST_SHINGLES)
    ), sizes or [config.shingle_words]
    doc_shingles = (
        documents.select(
            document_key(documents).alias("key"),
            extract_words(F.col("text")).alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("size", F.explode_outer(F.lit(sizes)))
        .withColumn("hash", F.xxhash64(F.slice("words", F.col("position") + 1, "size")))
    )
    n_preceding = F.least("position", F.lit(config.reach))
    context = F.slice(
        "words", F.col("position") - n_preceding + 1, n_preceding + config.window_words
    )
    is_full_shingle = F.col("position") + F.col("size") <= F.size("words")

    def scan_bucket(bucket: int) -> DataFrame:
        lookup = F.broadcast(
            shingles.select("shingle")
            .where(F.pmod("shingle", F.lit(n_buckets)) == bucket)
            .distinct()
        )
        is_head = (
            (F.col("position").isNull() | (F.col("position") == 0))
            & (F.col("size") == sizes[0])
            & (bucket == 0)
        )
        return (
            doc_shingles.join(
                lookup, (F.col("hash") == F.col("shingle")) & is_full_shingle, "left"
            )
            .where(F.col("shingle").isNotNull() | is_head)
            .withColumns({"is_head": is_head, "n_words": F.size("words")})
            .withColumn("context", F.when(F.col("shingle").isNotNull(), context))
            .select("key", "is_head", "n_words", "position", "shingle", "context")
        )

    return union_all(
        materialize(scan_bucket(bucket), "shingle-occurrences")
        for bucket in range(n_buckets)
    )


def _join_salted(
    occurrences: DataFrame, prefixes: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Join on `shingle`, salting each key in proportion to its frequency.

    Salts are sized to at least 1/10,000 of all occurrences, which caps the broadcast at 10,000 hot keys.
    """
    rows_per_salt = max(
        ROWS_PER_SALT, (frequencies.agg(F.sum("frequency")).first()[0] or 0) // 10_000
    )
    n_salts = F.ceil(F.coalesce("frequency", F.lit(1)) / rows_per_salt)
    salted = occurrences.join(
        F.broadcast(frequencies.where(F.col("frequency") > rows_per_salt)),
        "shingle",
        "left",
    )
    salted = salted.withColumn(
        "salt", F.pmod(F.xxhash64("key", "position"), n_salts)
    ).drop("frequency")
    return salted.join(
        prefixes.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        ["shingle", "salt"],
    )
