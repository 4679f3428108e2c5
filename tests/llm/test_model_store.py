import shutil

import numpy as np
import pytest

from tests.compare import to_row_tuples
from tests.llm.corpus import make_documents_df, prose
from tidemill.llm.crf import ChainCrf
from tidemill.llm.model_store import load_model, save_model
from tidemill.llm.perplexity import score_documents
from tidemill.llm.pitman_yor import SamplingConfig, train_language_model
from tidemill.llm.randomness import RandomnessModel
from tidemill.llm.seating import Restaurants

RANDOMNESS_MODEL = RandomnessModel({"ab": -1 / 3, "Z9": 2.5, "+/": 1e-300})


def test_small_models_round_trip_exactly(spark, tmp_path):
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(7, 3)), rng.normal(size=(2, 2)))
    save_model(spark, crf, tmp_path / "quality")
    save_model(spark, RANDOMNESS_MODEL, tmp_path / "randomness")

    loaded = load_model(spark, tmp_path / "quality")
    assert np.array_equal(loaded.weights, crf.weights) and np.array_equal(
        loaded.transitions, crf.transitions
    )
    assert load_model(spark, (tmp_path / "randomness").as_uri()) == RANDOMNESS_MODEL


def test_language_model_loaded_from_copy_produces_identical_scores(spark, tmp_path):
    sampling = SamplingConfig(
        contexts=Restaurants(0.5, 2.0), burn_in=0, samples=2, seed=3
    )
    trained = train_language_model(
        make_documents_df(spark, [(n, prose(n)) for n in range(20)]), sampling
    )
    save_model(spark, trained, tmp_path / "saved")
    loaded = load_model(spark, shutil.copytree(tmp_path / "saved", tmp_path / "copy"))

    assert all(
        "/copy/" in file
        for file in loaded.cells.inputFiles() + loaded.shards.inputFiles()
    )
    assert (loaded.sampling, loaded.parents) == (sampling, trained.parents)
    unseen_df = make_documents_df(
        spark, [(1, prose("unseen")), (2, "unknown words"), (3, None)]
    )
    assert sorted(to_row_tuples(score_documents(unseen_df, loaded))) == sorted(
        to_row_tuples(score_documents(unseen_df, trained))
    )


def test_rejects_overwrites_incomplete_saves_and_unknown_model_types(spark, tmp_path):
    with pytest.raises(FileExistsError):
        save_model(spark, RANDOMNESS_MODEL, tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    with pytest.raises(TypeError):
        save_model(spark, "a text", tmp_path / "new")

    (tmp_path / "model.json").write_text('{"kind": "other"}')
    with pytest.raises(ValueError, match="unknown kind"):
        load_model(spark, tmp_path)
