"""Detect and redact credentials that match known patterns or that a character model scores as random.

All logic is built from column expressions on the text, so a scan runs in the JVM without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import text_or_empty
from tidemill.llm.randomness import RandomnessModel
from tidemill.llm.spans import regex_matches, replace_spans


class SecretRule(NamedTuple):
    """Flags capture `group` of `pattern` as a secret if it is at least `min_chars` long. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# An assigned value that is too short must still be consumed by the match, so its length is checked outside the pattern.
KNOWN_PATTERNS = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
CANDIDATE_RULE = SecretRule("random", "[A-Za-z0-9+/_-]{16,}={0,2}")
# Ordinary words and identifiers outnumber secrets by thousands to one, so require a likelihood ratio of e ** 8.
MIN_LOG_RATIO = 8.0
PLACEHOLDER = "[SECRET]"


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in `text` as structs of `kind`, `start` and `end`, sorted by start and then rule order.

    Offsets are zero-based code points with exclusive ends. Spans of the same kind never overlap, but those of
    different kinds may: the model only adds spans of kind `random`. Null or empty text yields no spans.
    An assignment's span covers its value or, with `whole_matches`, everything from the keyword through the value.
    """

    def find_rule_spans(rule_index: int, rule: SecretRule) -> Column:
        matches = regex_matches(text_or_empty(text), rule.pattern)
        if rule is CANDIDATE_RULE:
            matches = F.filter(
                matches,
                lambda match: model.log_likelihood_ratio(match["text"])
                >= min_log_ratio,
            )

        def extract_secret(match: Column) -> Column:
            return (
                F.regexp_extract(match["text"], rule.pattern, rule.group)
                if rule.group
                else match["text"]
            )

        def to_span(match: Column) -> Column:
            length = F.length(match["text"] if whole_matches else extract_secret(match))
            fields = {
                "start": match["end"] - length,
                "order": rule_index,
                "kind": rule.kind,
                "end": match["end"],
            }
            return F.struct(
                *[F.lit(value).alias(name) for name, value in fields.items()]
            )

        return F.transform(
            F.filter(
                matches, lambda match: F.length(extract_secret(match)) >= rule.min_chars
            ),
            to_span,
        )

    sorted_spans = F.sort_array(
        F.concat(
            *[
                find_rule_spans(*indexed_rule)
                for indexed_rule in enumerate((*KNOWN_PATTERNS, CANDIDATE_RULE))
            ]
        )
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Return the secret `spans` for every row, including duplicate rows and null ids."""
    spans = secret_spans(F.col("text"), model, min_log_ratio, whole_matches)
    return documents.select(F.col("doc_id").cast("long"), spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows and columns. Null text stays null."""
    text = F.col("text").cast("string")
    return documents.withColumn(
        "text",
        replace_spans(text, secret_spans(text, model, min_log_ratio), placeholder),
    )
