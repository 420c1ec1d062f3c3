import math
import random
import zlib

import numpy as np
import pytest

from haulcast.llm import jobs
from haulcast.llm.log_bilinear import LogBilinear


def test_model_outperforms_count_baseline_on_held_out_documents(spark, larger_dir):
    held_out = jobs.language_scores(spark, larger_dir).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_gradient_matches_finite_differences_of_contrastive_objective():
    rng = np.random.default_rng(1)
    model = LogBilinear(np.full(5, 0.2), context=2, dimensions=3)
    model.state[:] = rng.normal(0, 0.5, len(model.state))
    contexts, targets, noise = (
        rng.integers(5, size=size) for size in [(2, 4, 2), (2, 4), (2, 3)]
    )

    def compute_objective(weights):
        embeddings = weights[:18].reshape(6, 3)
        projection = weights[18:36]
        bias = weights[36:]
        predicted = embeddings[contexts].reshape(2, 4, 6) @ projection.reshape(6, 3)
        logits = predicted @ embeddings[:5].T + bias - math.log(3)
        target_logits = np.take_along_axis(logits, targets[..., None], 2)
        noise_logits = np.take_along_axis(logits, noise[:, None], 2)
        return (
            -np.logaddexp(0, -target_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    weights = model.state[:41].astype(float)
    numerical_grad = [
        (compute_objective(weights + step) - compute_objective(weights)) / 1e-6
        for step in 1e-6 * np.eye(41)
    ]
    assert model.gradient(contexts, targets, noise) == pytest.approx(
        numerical_grad, abs=1e-3
    )
