"""Distinguish random strings from ordinary identifiers using two first-order character Markov models.

Training and scoring use native DataFrame operations. Only the character bigram counts are collected to the
driver, and their size is bounded by the alphabet.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import bounded_sample, text_or_empty
from tidemill.llm.spans import with_value

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
CHARACTER = f"[{re.escape(ALPHABET)}]"
_CODES = range(min(map(ord, ALPHABET)), max(map(ord, ALPHABET)) + 1)
# Interpolation weight of the character-class model, which limits the effect of an unseen bigram on the score.
_CLASS_SMOOTHING_WEIGHT = 0.2
_UNITS_PER_NAT, _ENTRY_BYTES = 100, 5
MAX_SAMPLE_DOCUMENTS = 500

# Words that are common in source code identifiers, regardless of the corpus language.
_PROGRAMMING_WORDS = """
abstract access account add address application array async attribute backup base block buffer build cache call
change check child class client close code column command config connection context convert copy count create
current custom data debug default delete device directory display document element empty enable encode error event
exception execute export factory field file filter find flag format frame function get global group handler header
history image import index info input instance item job json key label layout length level library limit link list
load local lock log manager map max message method model module name network next node number object offset open
option output package page parse path policy process project property provider proxy public query queue range read
record remove request resource response result schema script search server service session setting size source
start state status storage stream string system table target task test text thread timeout type update user utils
value version view window work write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratio of the random to the ordinary transition probability for each character bigram."""

    log_ratios: Mapping[str, float]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on the bigrams of `text`, labeled by `is_random`. Rows with a null in either are skipped."""
        bigram = F.explode(
            F.regexp_extract_all("text", F.lit(f"(?=({CHARACTER}{{2}}))"), 1)
        )
        counts = (
            samples.select("is_random", bigram.alias("pair"))
            .groupBy("is_random", "pair")
            .count()
            .collect()
        )
        random_probs, ordinary_probs = (
            _estimate_transition_probabilities(
                {
                    bigram: count
                    for is_random, bigram, count in counts
                    if is_random == label
                }
            )
            for label in (True, False)
        )
        return cls(
            {
                bigram: math.log(random_probs[bigram] / ordinary_probs[bigram])
                for bigram in random_probs
            }
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the random-to-ordinary log-likelihood ratio, in nats, of a token of two or more `ALPHABET` characters."""
        # Encode the lookup table as one literal of fixed-width numbers, so entries are read by offset without a search.
        ratios = (
            self.log_ratios.get(chr(first) + chr(second), 0)
            for first in _CODES
            for second in _CODES
        )
        table = F.lit(
            "".join(
                f"{round(ratio * _UNITS_PER_NAT):{_ENTRY_BYTES}}" for ratio in ratios
            ).encode()
        )

        def sum_bigram_scores(token_bytes: Column) -> Column:
            def char_index(position: Column) -> Column:
                return (
                    F.ascii(F.substring(token_bytes, position, 1).cast("string"))
                    - _CODES.start
                )

            def add_bigram_score(acc: Column, position: Column) -> Column:
                entry = char_index(position - 1) * len(_CODES) + char_index(position)
                return acc + F.substring(
                    table, entry * _ENTRY_BYTES + 1, _ENTRY_BYTES
                ).cast("string").cast("int")

            return F.aggregate(
                F.sequence(F.lit(2), F.length(token_bytes)),
                F.lit(0).cast("long"),
                add_bigram_score,
            )

        return with_value(token.cast("binary"), sum_bigram_scores) / _UNITS_PER_NAT


def build_training_samples(
    documents: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples (`text`, `is_random`) for an unlabeled corpus.

    Ordinary samples are programming terms and words from at most `max_documents` documents, both alone and
    combined into identifiers. Random samples are hashes of those words in encodings commonly used for keys.
    """
    texts = documents.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    sampled = bounded_sample(texts, F.col("doc_id"), max_documents)
    corpus_words = sampled.select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), 0)).alias("word")
    )
    programming_words = F.split(F.lit(" ".join(_PROGRAMMING_WORDS)), " ")
    seeds = (
        corpus_words.select(F.lower("word").alias("word"))
        .distinct()
        .withColumn("seed", F.xxhash64("word"))
        .union(
            documents.sparkSession.range(2_000).select(
                programming_words[F.col("id") % len(_PROGRAMMING_WORDS)], "id"
            )
        )
    )

    def seeded_int(salt: str, bound: int) -> Column:
        return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(bound)).cast("int")

    word = F.col("word")
    other_word = programming_words[seeded_int("partner", len(_PROGRAMMING_WORDS))]
    number = seeded_int("number", 3_000).cast("string")
    day = F.date_from_unix_date(seeded_int("day", 25_000)).cast("string")
    snake_case = F.concat_ws("_", other_word, word)
    identifiers = F.array(
        snake_case,
        F.upper(snake_case),
        F.upper(F.concat(word, other_word)),
        F.concat(other_word, F.initcap(word)),
        F.concat(F.initcap(word), F.initcap(other_word)),
        F.concat(word, F.initcap(other_word), number),
        F.concat_ws("-", word, other_word, day),
        F.concat_ws("/", other_word, word, number),
    )
    digest = F.sha2(F.col("seed").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base36 = F.concat(
        F.conv(digest.substr(1, 15), 16, 36), F.conv(digest.substr(16, 15), 16, 36)
    )
    encoded = F.array(
        base64,
        F.translate(base64, "+/=", "-_"),
        base36,
        F.lower(base36),
        digest.substr(1, 24),
    )
    ordinary_text = F.concat_ws(" ", word, identifiers[seeded_int("style", 8)])
    random_text = encoded[seeded_int("encoding", 5)]
    return seeds.select(
        F.stack(F.lit(2), ordinary_text, F.lit(False), random_text, F.lit(True)).alias(
            "text", "is_random"
        )
    )


def _estimate_transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Estimate P(second | first) for each bigram, interpolated with the character-class transition probability."""
    char_to_class = {
        character: members for members in _CHARACTER_CLASSES for character in members
    }
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[char_to_class[first]] += count
        class_pair_counts[char_to_class[first], char_to_class[second]] += count

    def probability(first: str, second: str) -> float:
        src_class = char_to_class[first]
        dst_class = char_to_class[second]
        class_prob = (
            (class_pair_counts[src_class, dst_class] + 1)
            / (class_totals[src_class] + len(_CHARACTER_CLASSES))
            / len(dst_class)
        )
        char_prob = (counts.get(first + second, 0) + class_prob) / (
            char_totals[first] + 1
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    return {
        first + second: probability(first, second)
        for first in ALPHABET
        for second in ALPHABET
    }
