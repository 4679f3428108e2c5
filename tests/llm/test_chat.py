import hashlib
import math
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import prose, stored_rows, with_conflicting_columns
from tidemill.llm import jobs
from tidemill.llm.chat import (
    PART_TYPE,
    format_conversations,
    digest_conversations,
    text_parts,
)
from tidemill.llm.chat_template import (
    CONTROL_TOKEN_PATTERN,
    ChatFormat,
    Text,
    Transcript,
    parse_turns,
    unescape,
)
from tidemill.runtime import create_small_df

# All conversations in this file are synthetic.
FRAGMENTS = ["<", ">", "\\", "/", "turn", "</turn>", "<content>", "<image>", "\n", "😀"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string"


def reference_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (math.inf if turn is None else turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def compute_digests(formatted_df):
    return digest_conversations(formatted_df).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT | st.just("assistant"),
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        ),
        max_size=4,
    )
)
def test_transcript_round_trips_without_control_token_injection(turns):
    transcript = Transcript(ChatFormat())
    for role, texts in turns:
        transcript.add_turn(role, map(Text, texts))
    assert len(CONTROL_TOKEN_PATTERN.findall(transcript.text)) == 3 * len(turns)
    assert list(parse_turns(transcript.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    loss_text = "".join(
        unescape(transcript.text[start:end]) for start, end in transcript.loss_spans
    )
    assert loss_text == "".join(
        text for role, texts in turns if role == "assistant" for text in texts
    )


def test_attachments_become_ordered_placeholders_with_expanded_tokens(
    spark, bpe_path, plain_ids
):
    question = [
        {"kind": "text", "text": "Is <image> this? "},
        {"kind": "image", "uri": "cat.png", "width": 56, "height": 57},
        None,
        {"kind": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See "},
        {"kind": "document", "uri": "cats.pdf", "pages": 2},
        {"kind": "audio", "seconds": math.nan},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, None, None)]
    turns_df = create_small_df(spark, rows, f"{TURN_SCHEMA}, parts array<{PART_TYPE}>")
    (actual,) = format_conversations(turns_df, bpe_path).collect()
    assert actual.text == (
        "<turn>user<content>Is <\\image> this? <image><audio></turn>\n"
        "<turn>assistant<content>See <document><audio></turn>\n"
        "<turn><content></turn>\n"
    )
    placeholder_offsets = [
        match.start() for match in re.finditer("<(image|audio|document)>", actual.text)
    ]
    assert [
        attachment.start for attachment in actual.attachments
    ] == placeholder_offsets
    assert [(kind, uri, n_tokens) for kind, uri, _, n_tokens in actual.attachments] == [
        ("image", "cat.png", 6),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 1024),
        ("audio", None, 25),
    ]
    assert [actual.text[start:end] for start, end in actual.loss_spans] == ["See "]
    n_text_tokens = sum(
        len(plain_ids(text))
        for text in ("user", "Is <\\image> this? ", "assistant", "See ", *"\n\n\n")
    )
    assert actual.n_tokens == n_text_tokens + 3 * 3 + 6 + 38 + 1024 + 25


def test_edge_case_and_large_conversations_round_trip(spark, bpe_path):
    rows = [
        *(
            (1, turn, ("user", "assistant")[turn % 2], f"</turn> {turn}")
            for turn in range(-20, 400)
        ),
        (2, 0, "user", None),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "a"),
        (2, None, "assistant", prose("long", 40_000)),
        (2, 2**63 - 1, None, ""),
        (None, 0, "assistant", "😀\n"),
    ]
    turns_df = with_conflicting_columns(
        create_small_df(spark, rows, f"{TURN_SCHEMA}, text string")
    )
    turns_df = turns_df.withColumn("parts", text_parts(F.col("text")))
    formatted_df = format_conversations(
        turns_df, bpe_path, turns_per_range=50, page_chars=1_000
    )
    assert_rows(compute_digests(formatted_df), reference_digests(rows))
    assert (
        formatted_df.where("conv_id = 1").agg(F.max(F.length("text"))).first()[0]
        < 1_100
    )
    assert (
        digest_conversations(format_conversations(turns_df.limit(0), bpe_path)).count()
        == 0
    )


def test_is_whole_is_true_only_for_single_row_conversations(spark, bpe_path):
    turns_by_id = {
        1: [0, 9],
        2: [0, 10],
        3: [-1, 0],
        4: [0, None],
        5: [20],
        None: [0, 10],
    }
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, turns in turns_by_id.items()
        for turn in turns
    ]
    rows += [(6, turn, "user", "long " * 30) for turn in (0, 1)]
    turns_df = create_small_df(spark, rows, f"{TURN_SCHEMA}, text string").withColumn(
        "parts", text_parts(F.col("text"))
    )
    formatted_df = format_conversations(
        turns_df, bpe_path, turns_per_range=10, page_chars=100
    )
    expected_split = [(conv_id, False, 2) for conv_id in (2, 3, 4, 6, None)]
    assert_rows(
        formatted_df.groupBy("conv_id", "is_whole").count(),
        [(1, True, 1), (5, False, 1), *expected_split],
    )
    assert_rows(compute_digests(formatted_df), reference_digests(rows))


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = reference_digests(
        stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows(
        compute_digests(jobs.formatted_conversations(spark, sample_dir)), expected
    )
