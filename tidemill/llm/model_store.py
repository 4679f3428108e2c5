"""Save and load trained models so they can be reused to score other corpora in later sessions.

A model is saved as a directory on any Spark-accessible file system. Small parameters go in `model.json`, which is
written last, so a directory without it is an incomplete save. Language model counts are stored alongside it as
Parquet tables, which executors write and read. Nothing is pickled, and the directory is relocatable.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidemill.llm.crf import ChainCrf
from tidemill.llm.pitman_yor import ParentState, PitmanYorModel, SamplingConfig
from tidemill.llm.randomness import RandomnessModel
from tidemill.llm.seating import Restaurants
from tidemill.llm.word_pairs import GridLayout
from tidemill.sources.files import HadoopFileSystem

Model = ChainCrf | RandomnessModel | PitmanYorModel
_MANIFEST_FILE = "model.json"


def save_model(spark: SparkSession, model: Model, path: str | Path) -> None:
    """Save a quality, randomness or language model to a new directory. An existing path is never overwritten."""
    fs = HadoopFileSystem(spark)
    if fs.exists(str(path)):
        raise FileExistsError(f"{path} already exists.")
    match model:
        case ChainCrf(weights, transitions):
            manifest = {
                "kind": "quality",
                "weights": weights.tolist(),
                "transitions": transitions.tolist(),
            }
        case RandomnessModel(log_ratios):
            manifest = {"kind": "randomness", "log_ratios": dict(log_ratios)}
        case PitmanYorModel():
            _write_counts(spark, model, path)
            manifest = {"kind": "language", **_get_language_model_params(model)}
        case _:
            raise TypeError(
                f"A {type(model).__name__} is not a model that can be saved."
            )
    fs.publish_text(f"{path}/{_MANIFEST_FILE}", json.dumps(manifest))


def load_model(spark: SparkSession, path: str | Path) -> Model:
    """Load a saved model, which reproduces the original scores exactly. Language models read lazily from `path`."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(f"{path}/{_MANIFEST_FILE}"):
        raise FileNotFoundError(f"No model has been completely saved at {path}.")
    match json.loads(fs.read_text(f"{path}/{_MANIFEST_FILE}")):
        case {"kind": "quality", "weights": weights, "transitions": transitions}:
            return ChainCrf(np.array(weights), np.array(transitions))
        case {"kind": "randomness", "log_ratios": log_ratios}:
            return RandomnessModel(log_ratios)
        case {"kind": "language", **parameters}:
            return _read_language_model(spark, parameters, path)
        case _:
            raise ValueError(f"The model at {path} is of an unknown kind.")


def _write_counts(spark: SparkSession, model: PitmanYorModel, path: str | Path) -> None:
    model.cells.write.parquet(f"{path}/cells")
    model.shards.write.parquet(f"{path}/shards")
    spark.createDataFrame(
        pa.table(list(model.grid.ranked.value), ["hash", "rank"])
    ).write.parquet(f"{path}/ranks")


def _get_language_model_params(model: PitmanYorModel) -> dict:
    return {
        "sampling": asdict(model.sampling),
        "grid": {
            "side": model.grid.side,
            "n_tokens": model.grid.n_tokens,
            "n_words": model.grid.n_words,
        },
        "parents": [parent._asdict() for parent in model.parents],
        "n_documents": model.n_documents,
        "tokens_per_cell": model.tokens_per_cell,
    }


def _read_language_model(
    spark: SparkSession, parameters: dict, path: str | Path
) -> PitmanYorModel:
    sampling = parameters["sampling"]
    levels = {level: Restaurants(**sampling[level]) for level in ("contexts", "parent")}
    # Safe to collect to the driver: only the most frequent words are ranked, and training caps their number.
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("hash")
    ranks_broadcast = spark.sparkContext.broadcast(
        (ranks["hash"].to_numpy(), ranks["rank"].to_numpy())
    )
    return PitmanYorModel(
        sampling=SamplingConfig(**sampling | levels),
        grid=GridLayout(**parameters["grid"], ranked=ranks_broadcast),
        cells=spark.read.parquet(f"{path}/cells"),
        shards=spark.read.parquet(f"{path}/shards"),
        parents=[ParentState(**parent) for parent in parameters["parents"]],
        n_documents=parameters["n_documents"],
        tokens_per_cell=parameters["tokens_per_cell"],
    )
