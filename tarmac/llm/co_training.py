"""Score the quality of documents with two classifiers that teach each other.

One sees only the text, the other only what is known about the page: source, language and length.
Both start from the labelled documents.  In each round each of them labels the
unlabelled documents it is surest of, and the other learns from them.  At the end
both are calibrated on labelled documents held out of training and their evidence is added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import textbytes
from tarmac.llm.quality_rules import N_FEATURES, measure

#: Bounds on the labelled documents and on the unlabelled pool used for training, chosen by a hash of their ids.
LABELLED_DOCUMENTS = 4000
POOL_DOCUMENTS = 4000
ROUNDS = 5
#: Share of the pool that each classifier labels for the other in a round, half for each class.
SHARE = 0.05
_BUCKETS = 64


def text_view(column: pa.Array) -> np.ndarray:
    """Features of texts: the mean features of their lines, weighted by length, and repetition."""
    parts = [np.zeros((0, N_FEATURES + 4))]
    for _, data, offsets in textbytes.slices(column):
        m, x, row, chars = measure(data, offsets)
        total = np.maximum(m["word_chars"], 1)[:, None]
        lines = np.stack([np.bincount(row, chars * f, len(total)) for f in x.T], 1) / total
        n = np.maximum(m["n_words"], 1)
        more = [m["n_repeat_words"] / n, m["n_symbols"] / n, m["n_dup_lines"] > 0, m["n_words"] < 20]
        parts.append(np.hstack([lines, np.stack(more, 1)]))
    return np.minimum(np.concatenate(parts), 5.0)


def page_view(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Features of page metadata; a null counts as a value of its own."""
    out = np.zeros((len(source), _BUCKETS + 10))
    for i, (s, code, n) in enumerate(zip(source.to_pylist(), lang.to_pylist(), n_chars.to_pylist(), strict=True)):
        out[i, zlib.crc32(f"source {s}".encode()) % _BUCKETS] = 1
        out[i, zlib.crc32(f"lang {code}".encode()) % _BUCKETS] = 1
        out[i, _BUCKETS + min(9, len(str(max(n or 0, 0))))] = 1
    return out


class Classifier:
    """Logistic regression by Newton's method, with a ridge penalty and equal weight for both classes."""

    def __init__(self) -> None:
        self.weights: np.ndarray | None = None
        self.scale, self.shift = 1.0, 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> None:
        x = np.hstack([x, np.ones((len(x), 1))])
        share = y.mean()
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            gradient = x.T @ (weight * (y - p)) - ridge * self.weights
            hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
            self.weights += np.linalg.solve(hessian, gradient)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality against even classes."""
        return self.scale * (x @ self.weights[:-1] + self.weights[-1]) + self.shift

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Platt scaling: refit scale and shift of the raw score on held-out labels."""
        self.scale, self.shift = 1.0, 0.0
        if 0 < y.sum() < len(y):
            scaled = Classifier()
            scaled.fit(self.score(x)[:, None], y)
            self.scale, self.shift = max(float(scaled.weights[0]), 0.0), float(scaled.weights[1])


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray]) -> tuple[list[Classifier], float]:
    """Train one classifier per view; returns them and the log odds of good quality among the labels.

    A fifth of the labelled rows is held out for calibration.  ``y`` must hold both classes.
    """
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[~held])) < 2:
        held[:] = False
    taught = [(v[~held], y[~held]) for v in views]
    models = [Classifier(), Classifier()]
    free = np.ones(len(pool[0]), bool)
    for step in range(ROUNDS + 1):
        for model, view, (x, known) in zip(models, views, taught, strict=True):
            model.fit(x, known)
            if held.any():
                model.calibrate(view[held], y[held])
        n = int(SHARE * len(free) / 2)
        if step == ROUNDS or n == 0 or free.sum() < 4 * n:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            rows = np.flatnonzero(free)
            odds = models[teacher].score(pool[teacher][rows])
            order = np.argsort(odds, kind="stable")
            poor, good = (o[np.abs(odds[o]) > 2] for o in (order[:n], order[-n:]))  # sure ones only
            chosen = rows[np.concatenate([poor, good])]
            labels = np.concatenate([np.zeros(len(poor)), np.ones(len(good))])
            x, known = taught[pupil]
            taught[pupil] = np.concatenate([x, pool[pupil][chosen]]), np.concatenate([known, labels])
            free[chosen] = False
    return models, float(np.log(y.mean() / (1 - y.mean())))


_VIEWED = ("text", "source", "lang", "n_chars")


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[Classifier], float] | None:
    """Co-train on labelled (``quality`` 1 good, 0 poor) and unlabelled documents; None without labels of both classes."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    pool = docs.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id", "left_anti")
    pool = pool.orderBy(F.xxhash64("doc_id"), "doc_id").limit(POOL_DOCUMENTS).withColumn("quality", F.lit(-1))

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            views = text_view(b["text"]), page_view(b["source"], b["lang"], b["n_chars"])
            rows = [pa.array([r.tobytes() for r in v], pa.binary()) for v in views]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["quality"], *rows], ["doc_id", "quality", "text_view", "page_view"])

    sample = docs.select("doc_id", *_VIEWED).join(F.broadcast(chosen.unionByName(pool)), "doc_id")
    found = sample.mapInArrow(view, "doc_id long, quality int, text_view binary, page_view binary").collect()
    found.sort(key=lambda r: (r.doc_id, bytes(r.text_view)))
    y = np.array([r.quality for r in found])
    if not (y == 1).any() or not (y == 0).any():
        return None
    views = [np.stack([np.frombuffer(r[c]) for r in found]) for c in ("text_view", "page_view")]
    return co_train([v[y >= 0] for v in views], y[y >= 0].astype(float), [v[y < 0] for v in views])


SCORES = "text_score double, page_score double, quality_score double"


def scores(docs: DataFrame, trained: tuple[list[Classifier], float] | None) -> Column:
    """A struct of chances that a document is good: by its text, by its page, and by both; 0.5 without a model."""

    def score(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        odds = np.zeros((3, len(text)))
        if trained:
            (by_text, by_page), prior = trained
            odds[0], odds[1] = by_text.score(text_view(text)), by_page.score(page_view(source, lang, n_chars))
            odds[2] = odds[0] + odds[1]
            odds += prior
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return pa.StructArray.from_arrays([pa.array(c) for c in chance], [f.split()[0] for f in SCORES.split(", ")])

    return F.arrow_udf(score, SCORES).asNondeterministic()(*[docs[c] for c in _VIEWED])


def co_trained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document; ``kept`` where good is likelier than poor."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trained = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", scores(docs, trained).alias("scores")).select("doc_id", "scores.*")
    return scored.withColumn("kept", F.col("quality_score") >= 0.5)
