"""Predefined corpus jobs. Each takes `(spark, data_dir)` and applies one operator to a full input table.

`data_dir` contains Parquet tables named `<name>.parquet`:

- `documents` (`doc_id`, `text`), and `labels` (`doc_id`, `quality`) for a subset of them.
- `benchmark` (`item_id`, `text`).
- `pages` (`page_id`, `url`, `html`).
- `embeddings` (`vec_id`, `embedding`).
- `conversations` (`conv_id`, `turn`, `role`, `text`).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.block_search import quantize, top_k
from tidemill.llm.chat import format_conversations, text_parts
from tidemill.llm.crf import ChainCrf
from tidemill.llm.decontamination import find_contamination
from tidemill.llm.packing import pack_sequences, explode_pieces
from tidemill.llm.page_differencing import extract_main_text
from tidemill.llm.perplexity import score_documents
from tidemill.llm.pitman_yor import train_language_model
from tidemill.llm.quality import MIN_SCORE, score_quality, train_quality_model
from tidemill.llm.randomness import RandomnessModel, build_training_samples
from tidemill.llm.secret_scan import CANDIDATE_RULE, KNOWN_PATTERNS, find_secrets
from tidemill.llm.simhash import find_near_duplicate_groups
from tidemill.llm.token_counts import count_tokens, load_vocabulary

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_FOLDS = 5
QUALITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
QUERY_EVERY, NEIGHBOURS = 50, 5


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_lines", "n_shared_lines"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a SentencePiece model."""
    vocabulary = load_vocabulary(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark passages and summarize the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Labels of `held_out` documents are not used in training."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", predicted
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of known-pattern matches.

    Spans cover the full pattern match, so the span of an assignment starts at its keyword.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    return find_secrets(
        documents,
        RandomnessModel.train(build_training_samples(documents)),
        whole_matches=True,
    ).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in KNOWN_PATTERNS],
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != CANDIDATE_RULE.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(CANDIDATE_RULE.kind),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained without the `held_out` fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(documents.where(~held_out))
    train_tokens = F.lit(model.grid.n_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as training text, with its loss spans and token count."""
    return format_text_turns(
        read_table(spark, data_dir, "conversations"), tokenizer_dir
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece with its source range, placement, token ids and their checksum."""
    pieces = explode_pieces(
        pack_sequences(documents, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def format_text_turns(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations whose turns have a plain `text` column."""
    with_parts = turns.select(
        "conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")
    )
    return format_conversations(
        with_parts, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )


def quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the quality model on labelled documents outside the test fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(QUALITY_TEST_FOLD))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a document to `fold`, out of five. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`. Only the driver needs access to it."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory, name)
