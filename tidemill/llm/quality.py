"""Scores document quality with a conditional random field (CRF) that labels each line good or bad.

A document's score is the length-weighted mean of its lines' probabilities of being good. The model uses
only text features. It is trained on a bounded sample, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    sizes_to_bounds,
    chunk_slices,
    chunk_batches,
    segment_ids,
    segment_sums,
)
from tidemill.llm.crf import ChainCrf
from tidemill.llm.documents import bounded_sample, select_id_and_text, to_utf8_bytes
from tidemill.llm.line_features import extract_line_features
from tidemill.operators.joins import broadcast_if_small

MIN_SCORE = 0.3
MAX_TRAINING_SAMPLES = 8_000
LINES_PER_SAMPLE = 64


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_samples: int = MAX_TRAINING_SAMPLES,
    penalty: float = 0.05,
) -> ChainCrf:
    """Train a CRF from `labels` with columns `doc_id` and `quality` (0 or 1). Lines inherit their document's label.

    Up to `max_samples` documents are sampled and split into sequences of up to `LINES_PER_SAMPLE` lines, of
    which at most `max_samples` are used. Sequences are concatenated in pairs so that the model also sees label
    transitions within a chain. Other label values, null ids and documents with conflicting labels are ignored.
    With no training data, the model predicts good and bad with equal probability for every line.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast_if_small(
        bounded_sample(valid_labels, F.col("doc_id"), max_samples), max_samples
    )
    sequences = (
        select_id_and_text(documents)
        .join(sampled_labels, "doc_id")
        .mapInArrow(
            _extract_line_sequences, "quality double, lines array<array<float>>"
        )
    )
    sample = (
        sequences.orderBy(F.xxhash64("lines", "quality")).limit(max_samples).toArrow()
    )

    lines = sample["lines"].combine_chunks()
    lengths = lines.value_lengths().to_numpy()
    n_features = extract_line_features(pa.array([b""])).features.shape[1]
    features = (
        lines.flatten().flatten().to_numpy().reshape(-1, n_features).astype(np.float64)
    )
    line_labels = np.repeat(sample["quality"].to_numpy().astype(np.int64), lengths)
    return ChainCrf.fit(
        features,
        line_labels,
        np.append(sizes_to_bounds(lengths)[:-1:2], len(features)),
        penalty,
    )


def quality_score(text: Column, model: ChainCrf) -> Column:
    """Return the expected fraction of the text in good lines, from 0 to 1. Null, empty or blank text scores 0."""

    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in chunk_slices(texts):
            lines = extract_line_features(texts[row_slice])
            good_bytes = segment_sums(
                lines.sizes * model.marginals(lines.features, lines.bounds),
                lines.bounds,
            )
            scores[row_slice] = good_bytes / np.maximum(
                segment_sums(lines.sizes, lines.bounds), 1
            )
        return pa.array(scores.clip(0, 1))

    return F.arrow_udf(score, "double")(to_utf8_bytes(text))


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return the quality `score` of every row, including duplicates and rows with null ids."""
    return documents.select(
        F.col("doc_id").cast("long"), quality_score(F.col("text"), model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: ChainCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least `min_score`, preserving all columns."""
    return documents.where(quality_score(F.col("text"), model) >= min_score)


def label_lines(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return one row per non-blank line with its zero-based `line_no`, size and probability of being `good`."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            lines = extract_line_features(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(segment_ids(lines.bounds)),
                    "line_no": lines.numbers,
                    "n_bytes": lines.sizes,
                    "good": model.marginals(lines.features, lines.bounds),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        label_batches, "doc_id bigint, line_no bigint, n_bytes bigint, good double"
    )


def _extract_line_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract line features from whole labelled documents and split them into training sequences."""
    for chunk in chunk_batches(batches):
        lines = extract_line_features(chunk["text"])
        starts = [
            start
            for doc_start, doc_end in pairwise(lines.bounds)
            for start in range(doc_start, doc_end, LINES_PER_SAMPLE)
        ]
        n_lines, n_features = lines.features.shape
        line_features = pa.ListArray.from_arrays(
            np.arange(n_lines + 1, dtype=np.int32) * n_features, lines.features.ravel()
        )
        sequences = pa.ListArray.from_arrays(
            pa.array([*starts, n_lines], pa.int32()), line_features
        )
        quality = chunk["quality"].take(segment_ids(lines.bounds)[starts])
        yield pa.record_batch({"quality": quality, "lines": sequences})
