"""Logistic regression and score calibration on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.ragged import Ragged, slice_by_weight

# One in this many labelled rows is held out from training for calibration.
_CALIBRATION_SPLIT_DIVISOR = 4
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 6
_TOLERANCE = 1e-4
_BLOCK_VALUES = 2**18


class Calibration(NamedTuple):
    """Platt scaling parameters that map a raw score to a probability."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by a hash of their id.

    Returns ``text``, ``label``, ``draw`` (the hash) and ``calibrates`` (true for the calibration split).
    Rows with a null id or label are dropped. Duplicate ids are deduplicated by taking the maximum label and text.
    """
    doc_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col) > 0).alias("label"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(matched_labels.orderBy("draw").limit(max_rows)), "doc_id"
    )
    sample = sampled_docs.groupBy("draw", "label").agg(F.max("text").alias("text"))
    return sample.withColumn(
        "calibrates", F.pmod("draw", F.lit(_CALIBRATION_SPLIT_DIVISOR)) == 0
    )


def fit_logistic(
    feature_indices: Ragged,
    feature_values: np.ndarray,
    targets: np.ndarray,
    width: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the ``width`` weights and the intercept that minimise log loss plus an L2 ``penalty`` on the weights.

    Each row of ``feature_indices`` holds a sparse example's column indices, and ``feature_values`` holds their values.
    """
    blocks = []
    for row_slice in slice_by_weight(feature_indices.lengths, _BLOCK_VALUES):
        bounds = feature_indices.bounds[row_slice.start : row_slice.stop + 1]
        value_slice = slice(bounds[0], bounds[-1])
        blocks.append(
            (
                Ragged(feature_indices.values[value_slice], bounds - bounds[0]),
                feature_values[value_slice],
                targets[row_slice],
            )
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        loss = penalty / 2 * _dot(weights, weights)
        gradient = np.r_[penalty * weights, 0.0]
        for indices, values, block_targets in blocks:
            logits = indices.sums(weights[indices.values] * values, float) + intercept
            errors = sigmoid(logits) - block_targets
            loss += np.sum(np.logaddexp(0, logits) - block_targets * logits)
            gradient[:-1] += np.bincount(
                indices.values, values * np.repeat(errors, indices.lengths), width
            )
            gradient[-1] += errors.sum()
        return loss, gradient

    solution = _minimise_lbfgs(compute_loss_and_gradient, np.zeros(width + 1))
    return solution[:-1], float(solution[-1])


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, default: Calibration
) -> Calibration:
    """Fit Platt scaling on held-out rows.

    Returns ``default`` if either class is missing or positives do not score higher than negatives on average.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not (
        n_positive and n_negative and scores[labels].mean() > scores[~labels].mean()
    ):
        return default
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    feature_indices = Ragged(
        np.zeros(len(scores), np.int64), np.arange(len(scores) + 1)
    )
    (slope,), intercept = fit_logistic(
        feature_indices, scores / scores.std(), targets, width=1, penalty=0
    )
    return Calibration(float(slope / scores.std()), intercept)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + _TOLERANCE * _dot(
            gradient, step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (
            improvement <= _TOLERANCE * max(loss, 1)
            and history
            or _dot(step, grad_delta) <= 0
        ):
            break
        history.append((step, grad_delta, _dot(step, grad_delta)))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike ``@``, summation order is independent of thread count, so fits are reproducible."""
    return float(np.einsum("i,i", left, right))
