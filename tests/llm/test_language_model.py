"""N-gram scores against counts made in plain Python, and held-out texts."""

from __future__ import annotations

import math

import numpy as np

from tradeatlas.llm import language_model
from tradeatlas.llm.common import read_corpus


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


def test_weights_equal_plain_expectation_maximisation(spark):
    rng = np.random.default_rng(5)
    chances, contexts = rng.random((2, 400)).astype("<f4"), rng.integers(1, 4, (2, 400)).astype("<u1")
    events = spark.createDataFrame([(chances[:, i:i + 100].tobytes(), contexts[:, i:i + 100].tobytes())
                                    for i in range(0, 400, 100)], "chances binary, contexts binary")
    found = language_model.learn_weights(events, 2, 0.3, rounds=3)
    weights = np.full((2, 5), 0.5)
    for _ in range(3):
        asked, used = np.zeros((2, 5)), np.zeros((2, 5))
        for (p1, p2), (c1, c2) in zip(chances.T.astype(float), contexts.T):
            lower = weights[0, c1] * p1 + (1 - weights[0, c1]) * 0.3
            share = weights[1, c2] * p2 / (weights[1, c2] * p2 + (1 - weights[1, c2]) * lower)
            asked[1, c2] += 1
            used[1, c2] += share
            asked[0, c1] += 1 - share
            used[0, c1] += (1 - share) * weights[0, c1] * p1 / lower
        weights = np.where(asked > 0, used / np.maximum(asked, 1e-9), weights)
    assert np.allclose(found[:, 1:4], weights[:, 1:4], atol=1e-6)


def test_held_out_documents_are_likelier_than_by_word_frequency(spark, data_root):
    rows = language_model.document_scores(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == read_corpus(spark, f"{data_root}/sf0.01", "documents").count()
    held_out = [r for r in rows if r.held_out]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.8
