"""Many penalised logistic regressions over the same rows, fitted together.

Each pass over the rows adds up loss, gradient and curvature for all settings
at once; only these sums leave the tasks.  A Newton step with the elastic-net
penalty then follows for every setting.  A handful of passes replaces one
iterative fit, with a job for each iteration, for every setting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most passes; well-behaved tables need fewer than ten.
PASSES = 100


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    """The feature vectors of a batch with a last column of ones."""
    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return np.column_stack([x, np.ones(len(x))])


def _sums(rows: DataFrame, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean loss, gradient and curvature of every setting at its coefficients ``b``."""
    n, d = b.shape
    i, j = np.triu_indices(d)

    def run(batches):
        total = np.zeros((1 + 1 + d + len(i), n))
        for batch in batches:
            if not len(batch):
                continue
            x, y, w = _inputs(batch), *(batch.column(c).to_numpy(zero_copy_only=False)[:, None] for c in (1, 2))
            z = x @ b.T
            p = 1 / (1 + np.exp(-z))
            total[0] += w.sum()
            total[1] += (w * (np.logaddexp(0, z) - y * z)).sum(axis=0)
            total[2 : 2 + d] += x.T @ (w * (p - y))
            total[2 + d :] += (x[:, i] * x[:, j]).T @ (w * p * (1 - p))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    found = sum(np.frombuffer(r["sums"]).reshape(-1, n) for r in rows.mapInArrow(run, "sums binary").collect())
    found = found[1:] / max(found[0, 0], 1e-300)
    curve = np.zeros((n, d, d))
    curve[:, i, j] = curve[:, j, i] = found[1 + d :].T
    return found[0], found[1 : 1 + d].T, curve


def _step(b: np.ndarray, slope: np.ndarray, curve: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Where the quadratic model around ``b`` plus the penalties is smallest, axis by axis; the intercept has no penalty."""
    out, slope = b.copy(), slope.copy()
    for _ in range(10_000):
        most = 0.0
        for k in range(b.shape[1]):
            free = k == b.shape[1] - 1
            at = curve[:, k, k] * out[:, k] - slope[:, k]
            new = at if free else np.sign(at) * np.maximum(np.abs(at) - l1, 0)
            new = new / np.maximum(curve[:, k, k] + (0 if free else l2), 1e-12)
            moved = new - out[:, k]
            out[:, k] = new
            slope += curve[:, :, k] * moved[:, None]
            most = max(most, float(np.abs(moved).max()))
        if most < 1e-10:
            break
    return out


def fit_logistics(df: DataFrame, settings: Sequence[tuple[float, float]], features: str = "features", label: str = "target",
                  weight: str = "w", tolerance: float = 1e-6) -> np.ndarray:
    """Coefficients for each (penalty, L1 share) of ``settings``, the intercept last.

    The objective is that of Spark's ``LogisticRegression`` without its own
    standardisation: mean weighted loss plus the elastic-net penalty.
    """
    rows = df.select(vector_to_array(features), F.col(label).cast("double"), F.col(weight).cast("double"))
    first = rows.first()
    penalty, share = np.array(settings, float).T
    l1, l2 = penalty * share, penalty * (1 - share)
    cost = lambda b: l1 * np.abs(b[:, :-1]).sum(axis=1) + l2 / 2 * (b[:, :-1] ** 2).sum(axis=1)
    best = trial = np.zeros((len(settings), len(first[0]) + 1 if first else 1))
    least = np.full(len(settings), np.inf)
    for _ in range(PASSES if first else 0):
        loss, slope, curve = _sums(rows, trial)
        loss += cost(trial)
        # A step that made it worse is halved.
        better = loss <= least + 1e-12
        best, least = np.where(better[:, None], trial, best), np.where(better, loss, least)
        trial = np.where(better[:, None], _step(trial, slope, curve, l1, l2), (best + trial) / 2)
        if np.abs(trial - best).max() < tolerance:
            break
    return best


def score_logistics(df: DataFrame, coefficients: np.ndarray, features: str = "features", label: str = "target") -> DataFrame:
    """(setting, p, label) of every row under each row of ``coefficients``."""
    n = len(coefficients)

    def run(batches):
        for batch in batches:
            p = 1 / (1 + np.exp(-_inputs(batch) @ coefficients.T))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(n, dtype=np.int32), len(batch))), pa.array(p.ravel()), batch.column(1).take(pa.array(np.repeat(np.arange(len(batch)), n)))],
                names=["setting", "p", label])

    return df.select(vector_to_array(features), F.col(label).cast("int")).mapInArrow(run, f"setting int, p double, `{label}` int")
