"""Linear regression solved exactly from one pass over the data.

All that a squared-error fit needs to know of its rows are sums of products: of every two slots, of each slot with the
target, and the plain sums.  Spark adds them up; a row with few non-zero slots, as one-hot inputs are, adds few products.
The table of sums is as large as the model, not as the data, and answers every
penalty, with or without an intercept.  Sums of folds can be added and subtracted, so a
whole cross-validated search needs no second pass.

The driver holds a few square matrices of the number of slots: 200 MB each at 5,000 slots.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.models.common import with_vectors

#: Slots of the target and of the constant 1 among the products; they come after the features.
_TARGET, _ONE = -1, -2


@dataclass
class Moments:
    """Sums of products over some rows: ``products[i, j]`` for features ``i, j``, then the target, then the constant 1."""

    products: np.ndarray

    @property
    def rows(self) -> float:
        return self.products[-1, -1]

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.products - other.products)

    def rmse(self, weights: np.ndarray, intercept: float) -> float:
        """Root mean squared error of a model over the rows."""
        w = np.append(weights, [-1.0, intercept])
        return float(np.sqrt(max(w @ self.products @ w, 0.0) / self.rows))


def moments(rows: DataFrame, target: str, by: str | None = None) -> dict:
    """The moments of ``features`` and ``target`` for every value of ``by`` (None if there is no ``by``)."""
    vector = F.unwrap_udt("features")
    size = F.coalesce(vector["size"], F.size(vector["values"]))
    slots = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    filled = F.zip_with(slots, vector["values"], lambda i, v: F.struct(i.alias("i"), v.alias("v")))
    own = [F.struct(F.lit(i).alias("i"), v.cast("double").alias("v")) for i, v in ((_TARGET, F.col(target)), (_ONE, F.lit(1)))]
    key = F.col(by) if by else F.lit(None).cast("int")
    entries = with_vectors(rows).select(key.alias("key"), size.alias("size"), F.concat(F.filter(filled, lambda e: e["v"] != 0), F.array(*own)).alias("e"))
    pairs = entries.select("key", "size", "e", F.explode("e").alias("a")).select("key", "size", "a", F.explode("e").alias("b")).where("a.i <= b.i")
    sums = pairs.groupBy("key", "a.i", F.col("b.i").alias("j")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("s"), F.max("size").alias("size")).toPandas()
    width = int(sums["size"].max()) if len(sums) else 0
    out = {}
    for k, part in sums.groupby("key", dropna=False):
        i, j = (np.where(part[c] >= 0, part[c], width - 1 - part[c]) for c in ("i", "j"))
        m = np.zeros((width + 2, width + 2))
        m[i, j] = m[j, i] = part["s"]
        out[k if by else None] = Moments(m)
    return out


def _solved(r: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The solution of ``r u = c`` for a scaled ``r``; the shortest one where slots depend on each other."""
    try:
        if len(c) == 0 or np.diag(np.linalg.cholesky(r)).min() > 1e-5:
            return np.linalg.solve(r, c)
    except np.linalg.LinAlgError:
        pass
    return np.linalg.lstsq(r, c, rcond=1e-10)[0]


def optimum(r: np.ndarray, c: np.ndarray, l1: float) -> np.ndarray:
    """The minimum of ``u.r.u / 2 - c.u + l1 |u|``, with exact zeros.

    Once it is known which slots are not zero, and their signs, the rest is a linear system.  Each step first guesses all signs at once
    from the slopes, which mostly ends the search soon.  Where a guess does not lower the value, the solution moves towards that of its
    present signs as far as this helps, and slots that reach zero leave; when none is left to move, the zero slot with the
    steepest slope joins.  The value falls with every step, so no signs come up twice.
    """
    u = _solved(r, c)
    if l1 == 0:
        return u
    value = lambda v: v @ (r @ v) / 2 - c @ v + l1 * np.abs(v).sum()

    def towards(signs: np.ndarray) -> np.ndarray:
        on = np.flatnonzero(signs)
        out = np.zeros(len(c))
        out[on] = _solved(r[np.ix_(on, on)], c[on] - l1 * signs[on])
        return out

    u = min(u, np.sign(u) * np.maximum(np.abs(u) - l1, 0.0), np.zeros(len(c)), key=value)
    joined = None
    while True:
        slope = r @ u - c
        if joined is None:
            reach = u * np.diag(r) - slope
            guess = towards(np.where(np.abs(reach) > l1, np.sign(reach), 0.0))
            if value(guess) < value(u) - 1e-12 * abs(value(u)):
                u = guess
                continue
        signs = np.sign(u)
        if joined is not None:
            signs[joined] = -np.sign(slope[joined])
        goal = towards(signs)
        if np.all(goal * signs >= 0):
            u, slope = goal, r @ goal - c
            steepest = np.argmax(np.where(u == 0, np.abs(slope), 0.0))
            if u[steepest] or abs(slope[steepest]) <= l1 * (1 + 1e-9) + 1e-12:
                return u
            joined = steepest
            continue
        step = goal - u
        crossing = np.flatnonzero(u * goal < 0)
        stops = np.unique(np.append(u[crossing] / -step[crossing], 1.0))
        curve, slant = step @ (r @ step) / 2, step @ slope
        change = [t * (t * curve + slant) + l1 * (np.abs(u + t * step).sum() - np.abs(u).sum()) for t in stops]
        if min(change) >= 0:  # only rounding is left
            return u
        t = stops[int(np.argmin(change))]
        left = crossing[u[crossing] / -step[crossing] == t] if t < 1 else []
        u = u + t * step
        u[left] = 0.0
        joined = None


def solve(m: Moments, reg_param: float = 0.0, elastic_net: float = 0.0, fit_intercept: bool = True) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the penalised squared error over the rows of ``m``.

    The penalty is ``reg (alpha sum s_j |w_j| + (1 - alpha) / (2 s_y) sum s_j^2 w_j^2)`` for standard deviations ``s``
    of features and target, added to half the mean squared error.  Slots that never change get weight 0.
    """
    mean = m.products / m.rows
    squares, average = np.diag(mean)[:-1], mean[:-1, -1]
    variance = squares - average**2
    changes = variance > 1e-12 * squares
    deviation = np.sqrt(np.where(changes, variance, 1.0))
    weights = np.zeros(len(average) - 1)
    used = np.flatnonzero(changes[:-1])
    if changes[-1] or not fit_intercept:
        both = mean[:-1, :-1] - np.outer(average, average) * fit_intercept
        scale = deviation[used]
        r = both[np.ix_(used, used)] / np.outer(scale, scale)
        r[np.diag_indices(len(used))] += reg_param * (1 - elastic_net) / deviation[-1]
        weights[used] = optimum(r, both[used, -1] / scale, reg_param * elastic_net) / scale
    return weights, float(average[-1] - weights @ average[:-1]) if fit_intercept else 0.0


def search(folds: dict, points: Sequence[dict]) -> list[float]:
    """Mean held-out RMSE of every ``regParam, elasticNetParam, fitIntercept`` in ``points`` over the folds' moments.

    Every fit reaches its optimum, so settings that differ in ``maxIter`` only are the same.
    """
    whole = sum(list(folds.values())[1:], next(iter(folds.values())))
    known: dict = {}
    for p in points:
        key = p["regParam"], p["elasticNetParam"] if p["regParam"] else 0.0, p["fitIntercept"]
        if key not in known:
            known[key] = float(np.mean([held.rmse(*solve(whole - held, *key)) for held in folds.values()]))
    return [known[p["regParam"], p["elasticNetParam"] if p["regParam"] else 0.0, p["fitIntercept"]] for p in points]
