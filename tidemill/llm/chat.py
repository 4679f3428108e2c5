"""Format conversations for training, with loss spans, attachment references and expanded token counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import sizes_to_bounds
from tidemill.llm.byte_bpe import ByteBpe
from tidemill.llm.chat_template import (
    CONTROL_TOKEN_PATTERN,
    ChatFormat,
    Transcript,
    parse_turns,
    typed_part,
    unescape,
)
from tidemill.llm.documents import text_or_empty
from tidemill.llm.workers import (
    ROWS_PER_BATCH,
    arrow_schema,
    broadcast_with_code,
    to_batches,
    to_rows,
)

PART_TYPE = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED_SCHEMA = (
    "conv_id bigint, turn_range bigint, page int, is_whole boolean, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<kind: string, uri: string, start: bigint, n_tokens: bigint>>, n_tokens bigint"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)
_DIGEST_OR_PAGE_SCHEMA = f"{DIGEST_SCHEMA}, pending struct<{FORMATTED_SCHEMA}>"
_LAST_RANGE = 2**63 - 1


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.make_valid_utf8(text_or_empty(text)).alias("text"),
        )
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | Path,
    chat_format: ChatFormat = ChatFormat(),
    turns_per_range: int = 1024,
    page_chars: int = 1 << 18,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_TYPE`).

    A conversation normally produces one row with its `text`, `loss_spans` (code point offsets of the trained
    roles' text), ordered `attachments` and `n_tokens`. Each turn's three markers count as one token each, and
    placeholders count as their expanded size. Large conversations are partitioned by `turn_range` and start a
    new `page` at the next turn after reaching `page_chars`. Concatenating the rows in that order gives the full
    text. `is_whole` is true if the entire conversation is on the first page of range 0.

    Null roles and texts are treated as empty strings, and null parts are dropped. Null turn numbers sort last,
    ties are broken by role and parts, and duplicate rows are preserved. Rows with a null `conv_id` are treated
    as a single conversation.
    """
    tokenizer = broadcast_with_code(turns.sparkSession, ByteBpe(tokenizer_path))
    schema = arrow_schema(FORMATTED_SCHEMA)

    def format_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in batched(
            _paginate_turns(to_rows(batches), chat_format, page_chars), ROWS_PER_BATCH
        ):
            segments = [CONTROL_TOKEN_PATTERN.split(page["text"]) for page in pages]
            _, bounds = tokenizer.value.encode(
                pa.array(
                    [segment for page in segments for segment in page],
                    pa.large_string(),
                )
            )
            for page, text_tokens in zip(
                pages,
                np.diff(bounds[sizes_to_bounds(list(map(len, segments)))]),
                strict=True,
            ):
                page["n_tokens"] += text_tokens
            yield pa.RecordBatch.from_pylist(pages, schema)

    turn = F.col("turn").cast("long")
    bucketed_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(turn / turns_per_range), F.lit(_LAST_RANGE)).alias(
            "turn_range"
        ),
        turn,
        F.make_valid_utf8(text_or_empty(F.col("role"))).alias("role"),
        "parts",
    )
    # A sentinel row with a null role in range 0 marks conversations that have turns in other ranges.
    sentinels = (
        bucketed_turns.where("turn_range != 0")
        .select("conv_id", F.lit(0).alias("turn_range"))
        .distinct()
    )
    return (
        bucketed_turns.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "turn_range")
        .sortWithinPartitions(
            "conv_id", "turn_range", F.asc_nulls_last("turn"), "role", "parts"
        )
        .mapInArrow(format_pages, FORMATTED_SCHEMA)
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute each conversation's digest from its formatted text and spans alone, for comparison with the source.

    `turns_sha256` covers each turn's role and content, each followed by a newline. `loss_sha256` covers the
    unescaped text in the loss spans. Single-row conversations are hashed map-side. Only the pages of the
    remaining conversations are shuffled, because a hash must consume them sequentially.
    """
    partial_schema = arrow_schema(_DIGEST_OR_PAGE_SCHEMA)
    schema = arrow_schema(DIGEST_SCHEMA)

    def digest_or_defer(page: dict) -> dict:
        return (
            _compute_digest(page["conv_id"], [page])
            if page["is_whole"]
            else {"conv_id": page["conv_id"], "pending": page}
        )

    def finalize_digest(conv_id: int | None, rows: Iterator[dict]) -> dict:
        first = next(rows)
        return (
            _compute_digest(conv_id, map(itemgetter("pending"), chain([first], rows)))
            if first["pending"]
            else first
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(map(digest_or_defer, to_rows(batches)), partial_schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (
                finalize_digest(*group)
                for group in groupby(to_rows(batches), itemgetter("conv_id"))
            ),
            schema,
        )

    partials = formatted.mapInArrow(map_partition, _DIGEST_OR_PAGE_SCHEMA).repartition(
        "conv_id"
    )
    return partials.sortWithinPartitions(
        "conv_id", "pending.turn_range", "pending.page"
    ).mapInArrow(reduce_partition, DIGEST_SCHEMA)


def _paginate_turns(
    turns: Iterable[dict], chat_format: ChatFormat, page_chars: int
) -> Iterator[dict]:
    for (conv_id, turn_range), range_turns in groupby(
        turns, itemgetter("conv_id", "turn_range")
    ):
        page_metadata = {
            "conv_id": conv_id,
            "turn_range": turn_range,
            "page": 0,
            "is_whole": turn_range == 0,
        }
        transcript = Transcript(chat_format)
        for turn in range_turns:
            if turn["role"] is None:
                page_metadata["is_whole"] = False
                continue
            if transcript.n_turns and transcript.n_chars >= page_chars:
                page_metadata["is_whole"] = False
                yield page_metadata | _page_fields(transcript)
                page_metadata["page"] += 1
                transcript = Transcript(chat_format)
            transcript.add_turn(
                turn["role"], map(typed_part, filter(None, turn["parts"] or ()))
            )
        if transcript.n_turns:
            yield page_metadata | _page_fields(transcript)


def _page_fields(transcript: Transcript) -> dict:
    """Return a page's content fields. `n_tokens` covers only markers and attachments; text tokens are added later."""
    return {
        "n_turns": transcript.n_turns,
        "text": transcript.text,
        "loss_spans": transcript.loss_spans,
        "attachments": list(map(tuple, transcript.attachments)),
        "n_tokens": 3 * transcript.n_turns
        + sum(attachment.n_tokens for attachment in transcript.attachments),
    }


def _compute_digest(conv_id: int | None, pages: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
    )
    for page in pages:
        for role, content in parse_turns(page["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in page["loss_spans"]:
            text = unescape(page["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(page["text"])
        totals["n_tokens"] += page["n_tokens"]
        totals["n_attachments"] += len(page["attachments"])
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
