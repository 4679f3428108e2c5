"""Fits a hierarchical Pitman-Yor bigram language model by blocked Gibbs sampling on Spark.

Every context word has a Chinese restaurant, whose customers are the words that follow it. Each of its tables
sends one customer to a parent restaurant that all contexts share, and the parent's tables draw from a uniform
vocabulary (Teh, "A Hierarchical Bayesian Language Model Based on Pitman-Yor Processes", 2006).

A sweep is one Spark job over the `word_pairs` grid. Each cell resamples its bigrams' table counts and reports them
per word. Each vocabulary shard aggregates those counts, resamples its words' parent tables, and sends every cell
the weights it needs for the next sweep. The counts stay distributed; only three totals per sweep are collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemill.llm.blocks import pack, unpack_block
from tidemill.llm.documents import select_id_and_text
from tidemill.llm.seating import Restaurants
from tidemill.llm.word_pairs import (
    Cell,
    GridLayout,
    count_pairs,
    plan_grid,
    sum_by_index,
)
from tidemill.llm.workers import repartition_by_slot
from tidemill.runtime import cached, materialize, create_small_df, union_all
from tidemill.session import overriding

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Message types, stored in `subject`: a cell's contexts, a cell's words, or the state of a whole shard.
_CONTEXTS, _WORDS, _SHARD = range(3)
_MESSAGE_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "sender": pa.int32(),
        "sweep": pa.int32(),
        "subject": pa.int32(),
        "body": pa.binary(),
        "customers": pa.int64(),
        "tables": pa.int64(),
        "mass": pa.float64(),
    }
)


@dataclass(frozen=True)
class SamplingConfig:
    """Hyperparameters for both restaurant levels, and the number of burn-in and sampling sweeps."""

    contexts: Restaurants = Restaurants(discount=0.8, strength=10.0)
    parent: Restaurants = Restaurants(discount=0.6, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def rng(self, *step: int) -> np.random.Generator:
        """Return a generator seeded deterministically for `step`, so that a retried task draws the same values."""
        return np.random.default_rng([self.seed, *step])


class ParentState(NamedTuple):
    """Parent restaurant state after a sweep: total counts, total unnormalised mass and new-table mass per word."""

    customers: int
    tables: int
    total_mass: float
    spare_mass: float


@dataclass(frozen=True)
class PitmanYorModel:
    """Posterior samples of the seating arrangement, stored as materialized DataFrames.

    `cells` holds each cell's bigrams in `block` and their table counts, summed over samples, in `tables`. The `block`
    column of `shards` holds each shard's ids and counts and, per sample, each word's table count as a context and
    its customer and table counts in the parent. `parents` holds the parent's totals for each sample.
    """

    sampling: SamplingConfig
    grid: GridLayout
    cells: DataFrame
    shards: DataFrame
    parents: Sequence[ParentState]
    n_documents: int
    tokens_per_cell: int


def train_language_model(
    documents: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    tokens_per_cell: int = 4_000_000,
) -> PitmanYorModel:
    """Train the model on every token of every row. Null or empty text consists of only the end token."""
    if sampling.burn_in < 0 or sampling.samples < 1:
        raise ValueError("At least one sweep must be kept as a sample.")
    # Every step materializes its output, so its shuffle files can be deleted without waiting for garbage collection.
    with overriding(documents.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return _train(documents, sampling, tokens_per_cell)


def _train(
    documents: DataFrame, sampling: SamplingConfig, tokens_per_cell: int
) -> PitmanYorModel:
    texts = select_id_and_text(documents).select("text")
    grid = plan_grid(texts, tokens_per_cell)
    # Entry `n` of both lists is the input to sweep `n`.
    messages = [
        create_small_df(documents.sparkSession, [], from_arrow_schema(_MESSAGE_SCHEMA))
    ]
    parents = [ParentState(grid.n_words, grid.n_words, 1.0, 0.0)]
    with cached(repartition_by_slot(count_pairs(texts, grid), grid.cells)) as cells:
        for sweep_index in range(sampling.burn_in + sampling.samples):
            replies, parent = _run_sweep(
                _GibbsSweep(
                    sampling, grid.side, grid.n_words, sweep_index, parents[-1]
                ),
                cells,
                messages[-1],
            )
            messages.append(replies)
            parents.append(parent)
        sample_indices = range(sampling.burn_in, len(parents) - 1)
        sweeps = [
            _GibbsSweep(
                sampling, grid.side, grid.n_words, sweep_index, parents[sweep_index]
            )
            for sweep_index in sample_indices
        ]
        model_cells = _sum_table_counts(
            cells,
            union_all(messages[sweep_index] for sweep_index in sample_indices),
            sweeps,
        )
    shards = _merge_shard_samples(
        union_all(messages[sweep_index + 1] for sweep_index in sample_indices),
        grid.side,
    )
    return PitmanYorModel(
        sampling,
        grid,
        model_cells,
        shards,
        parents[-len(sample_indices) :],
        documents.count(),
        tokens_per_cell,
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sampling pass over all restaurants, conditioned on the state from the previous pass."""

    sampling: SamplingConfig
    side: int
    n_words: int
    number: int
    before: ParentState

    def seat_cell(self, slot: int, cell: Cell, messages: pa.Table) -> np.ndarray:
        """Sample each bigram's table count. The first sweep initialises the counts from their asymptotic power law."""
        restaurants = self.sampling.contexts
        if self.number == 0:
            return np.ceil(cell.counts**restaurants.discount).astype(np.int64)
        payloads = {
            row["subject"]: row["body"]
            for row in messages.to_pylist()
            if row["sweep"] == self.number - 1
        }
        tables = np.ones_like(cell.counts)
        repeated = np.flatnonzero(cell.counts > 1)
        new_table_weight, mass = (
            np.frombuffer(payloads[subject], np.float32)[
                _dense_ranks(indices[repeated])
            ].astype(np.float64)
            for subject, indices in zip((_CONTEXTS, _WORDS), cell.places(), strict=True)
        )
        weights = (
            new_table_weight * (mass + self.before.spare_mass) / self.before.total_mass
        )
        rng = self.sampling.rng(self.number, 1, slot)
        tables[repeated] = restaurants.draw_tables(cell.counts[repeated], weights, rng)
        return tables

    def report(self, cell_row: pa.Table, messages: pa.Table) -> pa.Table:
        """Report per-id customer, table and repeated-bigram counts to a cell's two shards.

        Only ids with repeated bigrams need weights in the reply.
        """
        slot = cell_row["slot"][0].as_py()
        cell = Cell.unpacked(cell_row["block"][0].as_py())
        tables = self.seat_cell(slot, cell, messages)
        reports = []
        for subject, indices in zip((_CONTEXTS, _WORDS), cell.places(), strict=True):
            ids, shard = cell[subject], divmod(slot, self.side)[subject]
            sums = (
                sum_by_index(indices, bigram_values, len(ids))
                for bigram_values in (cell.counts, tables, cell.counts > 1)
            )
            reports.append(
                {
                    "slot": shard,
                    "sender": slot,
                    "subject": subject,
                    "body": pack(ids, *sums),
                }
            )
        return pa.Table.from_pylist(reports, _MESSAGE_SCHEMA)

    def seat_parent(self, reports: pa.Table) -> pa.Table:
        """Resample one shard's parent table counts, and return its state and the weights the cells requested."""
        shard = reports["slot"][0].as_py()
        rows = reports.to_pylist()
        ids = np.empty(0, np.int64)
        for row in rows:
            ids = _sorted_union(ids, unpack_block(row["body"])[0])
        customers, tables = np.zeros((2, 2, len(ids)), np.int64)
        requested_indices = []
        for row in rows:
            reported_ids, reported_customers, reported_tables, repeat_counts = (
                unpack_block(row["body"])
            )
            indices = np.searchsorted(ids, reported_ids)
            customers[row["subject"], indices] += reported_customers
            tables[row["subject"], indices] += reported_tables
            requested_indices.append(indices[repeat_counts > 0].astype(np.int32))

        parent = self.sampling.parent
        rng = self.sampling.rng(self.number, 2, shard)
        # All shards share one parent restaurant, so they must draw the same new-table weight for it.
        new_table_weight = parent.draw_openness(
            self.before.tables, self.sampling.rng(self.number, 3)
        )
        parent_tables = parent.draw_tables(
            tables[_WORDS],
            np.full(len(ids), new_table_weight / (self.n_words + 1)),
            rng,
        )
        mass = rng.gamma(tables[_WORDS] - parent.discount * parent_tables)
        weights = np.array(
            [self.sampling.contexts.draw_openness(tables[_CONTEXTS], rng), mass],
            np.float32,
        )

        state = {
            "slot": shard,
            "subject": _SHARD,
            "body": pack(ids, customers[_WORDS], *tables, parent_tables),
        }
        totals = {
            "customers": tables[_WORDS].sum(),
            "tables": parent_tables.sum(),
            "mass": mass.sum(),
        }
        replies = [
            {
                "slot": row["sender"],
                "subject": row["subject"],
                "body": weights[row["subject"], indices].tobytes(),
            }
            for row, indices in zip(rows, requested_indices, strict=True)
        ]
        return pa.Table.from_pylist(
            [{"sweep": self.number, **row} for row in (state | totals, *replies)],
            _MESSAGE_SCHEMA,
        )


def _run_sweep(
    sweep: _GibbsSweep, cells: DataFrame, messages: DataFrame
) -> tuple[DataFrame, ParentState]:
    """Run one sweep and return its materialized messages and the updated parent state."""
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    reports = _cogroup_with_weights(cells, messages, sweep.side).applyInArrow(
        lambda cell_row, cell_messages: sweep.report(cell_row, cell_messages), schema
    )
    replies = (
        repartition_by_slot(reports, sweep.side)
        .groupBy("slot")
        .applyInArrow(lambda shard_reports: sweep.seat_parent(shard_reports), schema)
    )
    replies = materialize(replies, "seating")
    totals = sorted(
        replies.where(F.col("subject") == _SHARD)
        .select("slot", "customers", "tables", "mass")
        .collect()
    )
    customers, tables, mass = (
        sum(row[name] for row in totals) for name in ("customers", "tables", "mass")
    )
    parent = sweep.sampling.parent
    new_table_mass = sweep.sampling.rng(sweep.number, 0).gamma(
        parent.strength + parent.discount * tables
    )
    return replies, ParentState(
        customers, tables, mass + new_table_mass, new_table_mass / (sweep.n_words + 1)
    )


def _cogroup_with_weights(cells: DataFrame, messages: DataFrame, n_shards: int):
    weights = repartition_by_slot(
        messages.where(F.col("subject") != _SHARD), n_shards**2
    )
    return cells.groupBy("slot").cogroup(weights.groupBy("slot"))


def _sum_table_counts(
    cells: DataFrame, messages: DataFrame, sweeps: Sequence[_GibbsSweep]
) -> DataFrame:
    """Sum each bigram's table counts over the sweeps. Recomputing them from their seeds is cheaper than storing them."""

    def sum_cell_tables(cell_row: pa.Table, cell_messages: pa.Table) -> pa.Table:
        slot = cell_row["slot"][0].as_py()
        cell = Cell.unpacked(cell_row["block"][0].as_py())
        return cell_row.append_column(
            "tables",
            [
                [
                    pack(
                        sum(
                            sweep.seat_cell(slot, cell, cell_messages)
                            for sweep in sweeps
                        )
                    )
                ]
            ],
        )

    schema = "slot int, block binary, n_tokens bigint, tables binary"
    return materialize(
        _cogroup_with_weights(cells, messages, sweeps[0].side).applyInArrow(
            sum_cell_tables, schema
        ),
        "model-cells",
    )


def _merge_shard_samples(messages: DataFrame, n_shards: int) -> DataFrame:
    """Merge each shard's per-sweep states into one block that stores its word ids only once."""

    def merge_states(states: pa.Table) -> pa.Table:
        samples = [
            unpack_block(body.as_py()) for body in states.sort_by("sweep")["body"]
        ]
        block = pack(
            *samples[0][:2], *(column for sample in samples for column in sample[2:])
        )
        return pa.table({"slot": states["slot"][:1], "block": [block]})

    states = repartition_by_slot(messages.where(F.col("subject") == _SHARD), n_shards)
    return materialize(
        states.groupBy("slot").applyInArrow(merge_states, "slot int, block binary"),
        "model-shards",
    )


def _dense_ranks(indices: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each index."""
    return np.cumsum(np.bincount(indices) > 0)[indices] - 1


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays and remove duplicates."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return merged[np.append(True, merged[1:] != merged[:-1])]
