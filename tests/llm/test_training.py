"""Tests for parameter mixing with weight arrays that are too large to copy cheaply."""

from pathlib import Path

import numpy as np
import pytest

from kinsift.llm.language_model import LanguageModel
from kinsift.llm.maxent import MaxEntParams
from kinsift.llm.training import SharedWeights, run_mixing_step_in_place
from kinsift.storage import get_shared_folder
from tests.llm.corpus import documents


def test_applies_weight_deltas_without_full_collect(spark, monkeypatch):
    def update_weights(weights, batches):
        weights += np.arange(len(weights)) % 5
        return sum(map(len, batches))

    examples_df = spark.range(10).toDF("draw")
    weights = np.ones(2**21 + 3, np.float32)
    for method in ("toArrow", "toPandas", "collect"):
        monkeypatch.setattr(
            type(examples_df),
            method,
            lambda _: pytest.fail("all changes were fetched at once"),
        )
    run_mixing_step_in_place(examples_df, 2, weights, update_weights)
    assert np.array_equal(weights, 1 + np.arange(len(weights)) % 5)


def test_training_does_not_broadcast_weights_and_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    def list_intermediate_files():
        shuffle_files = Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data")
        return {*shuffle_files, *Path(get_shared_folder(spark)).rglob("part-*")}

    def checked_broadcast(value):
        assert not isinstance(value, np.ndarray)
        return broadcast(value)

    broadcast = spark.sparkContext.broadcast
    files_before = list_intermediate_files()
    monkeypatch.setattr(spark.sparkContext, "broadcast", checked_broadcast)
    texts = (
        " ".join(map(str, words))
        for words in np.random.default_rng(0).integers(0, 50, (100, 1_000))
    )
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    LanguageModel.train(docs_df, str(tmp_path), MaxEntParams(table_bits=12))
    assert (
        sum(path.stat().st_size for path in list_intermediate_files() - files_before)
        < 20_000
    )


def test_shared_weights_round_trip_with_memory_alignment(spark, tmp_path):
    weights = np.arange(100_003, dtype=np.float32)
    loaded = SharedWeights.write(spark, weights, str(tmp_path)).read()
    assert np.array_equal(loaded, weights) and loaded.ctypes.data % 64 == 0
    with pytest.raises(OSError, match="incomplete"):
        SharedWeights(f"file:{tmp_path}", weights.nbytes + 4).read()
