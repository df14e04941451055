"""Pack documents into training sequences of a fixed number of tokens by best fit.

Texts are tokenized, ended with a separator id and, only where longer than a
sequence, cut.  The pieces are then matched with gaps in supersteps: both sides
are ordered by length, each run of equally long pieces goes to the smallest gaps
that hold them, piece and gap meet by rank, the gaps shrink, and the next run
follows, longest pieces first.  A length is a whole number up to the capacity, so the
supersteps work on counts per length (at most ``capacity`` of them), while ranks
and places of the pieces themselves are computed in parallel.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

CAPACITY = 2048
SEPARATOR_ID = 0
#: Word encodings a worker keeps; beyond it, it starts afresh.
CACHED_WORDS = 1 << 20
_TEXTS_AT_ONCE = 512


class _WordEncoder(dict):
    """Token ids of texts, encoding each distinct word once.

    The tokenizer splits at white space before anything else and lower-cases, so
    a text's ids are those of its lower-case words in order.  Only a text with
    ``<|`` keeps its case: it may name a special token.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.begins, self.lengths = array("I"), array("q"), array("q")

    def __missing__(self, word: str) -> int:
        self[word] = index = len(self)
        self.new.append(word)
        return index

    def learn(self) -> None:
        """Encode the new words, many at a time; a token belongs to the word that it was made from.

        What a word turns into need not be one run of letters: the dotted capital I becomes a letter and a dot.
        """
        lengths, begins = np.zeros(len(self.new), np.int64), np.zeros(len(self.new), np.int64)
        for at in range(0, len(self.new), 500):
            group = self.new[at : at + 500]
            starts = np.cumsum([0, *(len(w) + 1 for w in group)])
            encoded = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            ends = np.searchsorted([start for start, _ in encoded.offsets], starts)
            begins[at : at + 500], lengths[at : at + 500] = ends[:-1] + len(self.ids), np.diff(ends)
            self.ids.extend(encoded.ids)
        self.begins.frombytes(begins.tobytes())
        self.lengths.frombytes(lengths.tobytes())
        self.new = []

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self) > CACHED_WORDS:
            self.reset()
        folded = [t if "<|" in t else t.encode().lower().decode() for t in texts]
        found = [np.array(list(map(self.__getitem__, t.replace("\n", " ").split(" "))), np.int64) for t in folded]
        self.learn()
        ids, begins, lengths = np.array(self.ids, np.uint32), np.array(self.begins), np.array(self.lengths)
        for words in found:
            length = lengths[words]
            shift = np.repeat(begins[words] - (np.cumsum(length) - length), length)
            yield ids[shift + np.arange(len(shift))]


@cache
def _encoder(path: str) -> _WordEncoder:
    """A worker's encoder, kept between its tasks."""
    return _WordEncoder(path)


def token_pieces(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and its rank in its task.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and yields the
    separator alone.  ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names on each worker.  ``with_ids`` adds the
    pieces' token ids.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    if with_ids:
        schema += ", ids array<int>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows = []
                texts = [t or "" for t in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(SEPARATOR_ID)).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        row = (doc_id, k, start, len(own), zlib.crc32(own), task, seen[len(own)])
                        rows.append(row + (own.astype(np.int32),) if with_ids else row)
                        seen[len(own)] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                kinds += [pa.list_(pa.int32())] * with_ids
                names = [f.split()[0] for f in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Returns runs ``(length, first_rank, n, first_sequence, offset)``: of the
    pieces of that length, number ``first_rank + i`` lies at ``offset`` of
    sequence ``first_sequence + i``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, how many)
    order: list[int] = []  # the gaps that exist, sorted
    placed, opened = [], 0

    def leave(gap: int, run: tuple[int, int]) -> None:
        if gap and run[1]:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(order, length)
            if k < len(order):
                gap = order[k]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[k]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            used = min(n, -(-left // (gap // length)))
            leave(gap, (first + used, n - used))
            while left and gap >= length:  # a layer of pieces over these sequences
                m = min(used, left)
                placed.append((length, rank, m, first, capacity - gap))
                rank, left = rank + m, left - m
                leave(gap, (first + m, used - m))
                gap, used = gap - length, m
            leave(gap, (first, used))
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    Equally long pieces are interchangeable, so ties, repeated rows and null ids
    need no special care.  No piece yields no row.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece_counts")
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    runs = spark.createDataFrame(
        best_fit(counts, capacity), "length long, first_rank long, n long, first_sequence long, offset long"
    )
    ranked = pieces.join(base, ["length", "task"]).withColumn("rank", F.col("task_rank") + F.col("before"))
    # The runs follow from at most `capacity` counts, so their number has a fixed bound.
    inside = (ranked["length"] == runs["length"]) & ranked["rank"].between(runs["first_rank"], runs["first_rank"] + runs["n"] - 1)
    return ranked.join(F.broadcast(runs), inside).select(
        *[ranked[c] for c in pieces.columns if c not in ("task", "task_rank")],
        (runs["first_sequence"] + ranked["rank"] - runs["first_rank"]).alias("sequence_id"),
        runs["offset"],
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 tokens; one row per piece, with its token ids."""
    return pack(token_pieces(docs, with_ids=True))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of the whole ``documents`` table go, without their token ids."""
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
