"""Keep or reject documents by labelling their lines as content or boilerplate.

Plain measures reject very short and self-repeating texts.  For the others a
linear-chain conditional random field labels the sequence of lines (Viterbi
decoding), and a document stays if content lines hold at least half of its
characters.  The field is trained on documents whose quality is known: lines
start with their document's label, and between training rounds those lines of
poor documents that look like content are relabelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import textbytes

#: The field is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 2000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LETTER = _UPPER | np.isin(np.arange(256), list(range(97, 123)))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\")"))
N_FEATURES = 11


def _tally(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Measures per text of a slice, then features, text and characters of every line with a word."""
    rows = len(offsets) - 1
    w = textbytes.words(data, offsets, fold_case=False)
    starts_char = (data & 0xC0) != 0x80
    chars = _tally(starts_char & ~textbytes.SPACE[data])
    symbols = _tally(_SYMBOL[data])

    at, value = textbytes.windows(w, REPEAT_WINDOW)
    key = textbytes.mixed(value + w.row[at].astype(np.uint64))
    _, group, n = np.unique(key, return_inverse=True, return_counts=True)
    again = at[n[group] > 1]
    cover = np.zeros(len(w.row) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    repeated = _tally(np.cumsum(cover[:-1]) > 0)

    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, w.start)
    first = np.flatnonzero(np.diff(before, prepend=-1) | np.diff(w.row, prepend=-1))
    last = np.append(first[1:], len(w.row))
    line_row, k = w.row[first], before[first]
    start = np.maximum(offsets[line_row], np.concatenate([[0], breaks + 1])[k])
    end = np.minimum(offsets[line_row + 1], np.append(breaks, len(data))[k])
    line = textbytes.mixed(textbytes.span_hashes(data, start, end) + line_row.astype(np.uint64))
    duplicate = np.ones(len(line), bool)
    duplicate[np.unique(line, return_index=True)[1]] = False

    n_words, line_chars = last - first, chars[end] - chars[start]

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = _tally(flags[data])
        return np.minimum((total[end] - total[start]) / np.maximum(of, 1), 3.0)

    letters = _tally(_LETTER[data])
    features = np.stack(
        [
            np.ones(len(line)),
            share(_SYMBOL, n_words),
            share(np.arange(256) == ord("!"), n_words),
            share(np.arange(256) == ord("|"), n_words),
            share(_UPPER, letters[end] - letters[start]),
            share(_DIGIT, line_chars),
            (repeated[last] - repeated[first]) / n_words,
            duplicate,
            n_words < 4,
            _SENTENCE_END[data[w.end[last - 1] - 1]] if len(line) else np.zeros(0),
            np.minimum(line_chars / n_words / 10, 3.0),
        ],
        axis=1,
    ).astype(float)
    per_row = lambda total, at: total[at[1:]] - total[at[:-1]]
    word_at = np.searchsorted(w.row, np.arange(rows + 1))
    measures = {
        "n_words": np.diff(word_at),
        "word_chars": per_row(chars, offsets),
        "n_symbols": per_row(symbols, offsets),
        "n_dup_lines": np.bincount(line_row[duplicate], minlength=rows),
        "n_repeat_words": per_row(repeated, word_at),
    }
    return measures, features, line_row, line_chars


class LineField:
    """A linear-chain conditional random field with the labels content (0) and boilerplate (1)."""

    def __init__(self, weights: np.ndarray | None = None, moves: np.ndarray | None = None) -> None:
        self.weights = np.zeros(N_FEATURES) if weights is None else weights  # score of boilerplate over content
        self.moves = np.zeros((2, 2)) if moves is None else moves  # score of each label after each

    def decode(self, scores: list[float]) -> list[int]:
        """The likeliest labels of a sequence of lines (Viterbi); ties go to content."""
        (a, b), (c, d) = self.moves.tolist()
        content, boilerplate, came = 0.0, scores[0], []
        for s in scores[1:]:
            from_c, from_b = content + b > boilerplate + d, content + a >= boilerplate + c
            came.append((0 if from_b else 1, 0 if from_c else 1))
            content, boilerplate = max(content + a, boilerplate + c), max(content + b, boilerplate + d) + s
        label = int(boilerplate > content)
        labels = [label]
        for back in reversed(came):
            label = back[label]
            labels.append(label)
        return labels[::-1]

    def _posterior(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each line, and of each move into it; sequences are padded rows of ``x``."""
        n, length = real.shape
        score = np.stack([np.zeros((n, length)), x @ self.weights], 2)
        ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            step = np.logaddexp(*(ahead[:, t - 1, i, None] + self.moves[i] for i in (0, 1))) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp(*(self.moves[:, j] + (score[:, t + 1, j] + back[:, t + 1, j])[:, None] for j in (0, 1)))
            back[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
        label = np.exp(ahead + back - total) * real[:, :, None]
        move = ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None, :] - total[..., None]
        return label, np.exp(np.where(real[:, 1:, None, None], move, -np.inf))

    def fit(self, documents: list[np.ndarray], poor: np.ndarray, rounds: int = 3, steps: int = 60) -> LineField:
        """Maximum likelihood by gradient ascent; ``documents`` hold the features of their lines."""
        if not documents or poor.all() or not poor.any():
            return self
        length = np.array([len(d) for d in documents])
        x = np.zeros((len(documents), length.max(), N_FEATURES))
        real = np.arange(length.max()) < length[:, None]
        x[real] = np.concatenate(documents)
        y = (poor[:, None] & real).astype(int)
        balance = np.where(poor, 0.5 / poor.mean(), 0.5 / (1 - poor.mean())) / length
        weight = balance / balance.sum()
        for _ in range(rounds):
            hot = np.stack([1 - y, y], 2) * real[:, :, None]
            moved = hot[:, :-1, :, None] * hot[:, 1:, None, :]
            speed = [np.zeros(N_FEATURES), np.zeros((2, 2))]
            for _ in range(steps):
                label, move = self._posterior(x, real)
                up = np.einsum("n,nt,ntf->f", weight, hot[:, :, 1] - label[:, :, 1], x) - 1e-4 * self.weights
                across = np.einsum("n,ntij->ij", weight, moved - move) - 1e-4 * self.moves
                speed = [0.9 * speed[0] + up, 0.9 * speed[1] + across]
                self.weights, self.moves = self.weights + speed[0], self.moves + speed[1]
            label, _ = self._posterior(x, real)
            y = ((label[:, :, 1] > 0.5) & poor[:, None] & real).astype(int)
            worst = label[:, :, 1].argmax(1)
            y[poor, worst[poor]] = 1
        return self


def train(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on at most ``TRAINING_DOCUMENTS`` documents with a known quality (0 poor, 1 good).

    Without documents of both kinds the field calls every line content.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in textbytes.slices(batch["text"]):
                _, x, row, _ = measure(data, offsets)
                ends = np.searchsorted(row, np.arange(len(offsets)))
                own = [x[a:b].astype(np.float32).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(at, len(own)) for c in ("doc_id", "quality")] + [pa.array(own, pa.binary())],
                    ["doc_id", "quality", "lines"],
                )

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    found = sample.mapInArrow(lines, "doc_id long, quality int, lines binary").where("length(lines) > 0").collect()
    found.sort(key=lambda r: (r.doc_id, bytes(r.lines)))
    features = [np.frombuffer(r.lines, np.float32).reshape(-1, N_FEATURES).astype(float) for r in found]
    return LineField().fit(features, np.array([r.quality == 0 for r in found], bool))


VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def verdict(text: Column, field: LineField) -> Column:
    """The measures and the decision for a text as a struct; a null text has no words and fails."""

    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in textbytes.slices(column):
            m, x, row, chars = measure(data, offsets)
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
            scores, ends = (x @ field.weights).tolist(), np.searchsorted(row, np.arange(len(offsets))).tolist()
            content = np.ones(len(scores), bool)
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                if b > a:
                    content[a:b] = np.array(field.decode(scores[a:b])) == 0
            good = np.bincount(row, chars * content, len(failed)) / np.maximum(m["word_chars"], 1)
            values = [*m.values(), failed, good, ~failed & (good >= MIN_CONTENT_SHARE)]
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in values], names))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    names = [f.split()[0] for f in VERDICT.split(", ")]
    kind = pa.struct([(n, pa.bool_() if n in ("base_failed", "kept") else pa.float64() if n == "content_share" else pa.int64()) for n in names])
    return F.arrow_udf(judge, VERDICT).asNondeterministic()(text)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns they had; ``labels`` lies in ``data_dir``."""
    field = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged = docs.select(F.struct("*").alias("row"), verdict(F.col("text"), field).alias("verdict"))
    return judged.where("verdict.kept").select("row.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and decision for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    field = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", verdict(F.col("text"), field).alias("verdict")).select("doc_id", "verdict.*")
