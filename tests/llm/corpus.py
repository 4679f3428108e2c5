"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemill.runtime import create_small_df

SYLLABLES = "ka lo mi ne su ta vor el in und ré ñu".split()
# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row count score slot block words size position fingerprint quality spans start length offset lines address "
    "group shard rank page n_tokens"
).split()


def prose(seed, words=60):
    """Generate deterministic sentences of pseudo-words with occasional line breaks."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(4, 12))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n\r\x0b\x0c "),
    (1004, "One"),
    (1005, "  ÉCOLE Straße İ    😀 日本語\x00\x1f two\n\n  spaces 's <|endoftext|> "),
    (1006, prose("long", 40_000)),
    (1007, "x" * 30_000),
    (1008, prose("twice")),
    (1008, prose("twice")),
    (1009, prose("one id")),
    (1009, prose("two texts")),
    (None, prose("no id")),
    (None, None),
    (-(2**62), prose("negative")),
]


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES})


def stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(sql, data_dir, **extra_tables):
    """Run a DuckDB query against the corpus tables in `data_dir` and any extra Arrow tables."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark", "embeddings")
    }
    with duckdb.connect() as conn:
        for name, table in (tables | extra_tables).items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))
