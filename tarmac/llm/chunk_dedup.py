"""Remove repeated passages by content-defined chunking.

A gear rolling hash over the last 32 bytes decides where a chunk ends, so the
same passage falls into the same chunks wherever it stands, and an insertion shifts only the
chunks around it.  Of equal chunks (by digest) the earliest in the corpus stays.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import textbytes
from tarmac.llm.exchange import SCHEMA, brought_together, bucketed, gathered, n_buckets
from tarmac.llm.removal import identified, remaining, remove_spans

#: Chunks have 32 to 1,024 bytes, 48 on average; only the last of a text may be longer or, if it is the only one, shorter.
MIN_BYTES = 32
MAX_BYTES = 1024
#: A chunk may end where these bits of the hash are zero.
END_BITS = np.uint32(0xF0000000)

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_AT_ONCE = 1 << 20
_LAST = np.iinfo(np.int64).max


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At every byte, the gear hash ``h = 2 h + gear[byte]`` modulo 2**32: that of the last 32 bytes."""
    h = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        h[reach:] += h[:-reach] << np.uint32(reach)
    return h


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """For every text of a slice, where its chunks end, in bytes of the slice."""
    ends = (np.flatnonzero((gear_hashes(data) & END_BITS) == 0) + 1).tolist()
    out = []
    for at, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = []
        k = bisect_left(ends, at + MIN_BYTES)
        while stop - at >= 2 * MIN_BYTES:
            while k < len(ends) and ends[k] < at + MIN_BYTES:
                k += 1
            at = min(ends[k] if k < len(ends) else stop, at + MAX_BYTES)
            if stop - at < MIN_BYTES:
                break
            own.append(at)
        out.append([*own, stop])
    return out


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``text_hash, start, end`` of every chunk that occurs earlier in the corpus, for each distinct text.

    ``docs`` has the columns of ``identified``.  Earlier means in a document with
    a smaller id or further up in the same one; the place of a text that several documents have is the smallest.
    """
    buckets = n_buckets(docs.sparkSession)
    kind = [("digest", "<u8", 2), ("doc", "<i8"), ("text", "<i8"), ("start", "<i8"), ("end", "<i8")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        least: dict[int, int] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            e = np.concatenate([np.zeros(0, kind), *held])
            e["doc"] = [least[t] for t in e["text"].tolist()]
            return bucketed(e, e["digest"][:, 0], buckets)

        for batch in batches:
            ids, hashes = batch["doc_id"].fill_null(_LAST).to_pylist(), batch["text_hash"].to_pylist()
            for at, data, offsets in textbytes.slices(batch["text"]):
                raw = data.tobytes()
                for i, (begin, ends) in enumerate(zip(offsets[:-1].tolist(), chunk_ends(data, offsets), strict=True), at):
                    known = hashes[i] in least
                    least[hashes[i]] = min(ids[i], least.get(hashes[i], _LAST))
                    if known:
                        continue
                    starts = [begin, *ends[:-1]]
                    e = np.zeros(len(ends), kind)
                    digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(starts, ends, strict=True)]
                    e["digest"] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
                    e["text"], e["start"], e["end"] = hashes[i], np.array(starts) - begin, np.array(ends) - begin
                    held.append(e)
                    size += len(e)
            if size > _AT_ONCE:
                yield flush()
                held, least, size = [], {}, 0
        yield flush()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = gathered(batches, kind)
        first, second = e["digest"].T
        e = e[np.lexsort((e["doc"], e["start"], e["text"], second, first))]
        place = (e["digest"][1:] == e["digest"][:-1]).all(1) & (e["text"][1:] == e["text"][:-1]) & (e["start"][1:] == e["start"][:-1])
        e = e[np.append(True, ~place)[: len(e)]]
        first, second = e["digest"].T
        e = e[np.lexsort((e["start"], e["text"], e["doc"], second, first))]
        e = e[1:][(e["digest"][1:] == e["digest"][:-1]).all(1)]
        for at in range(0, len(e), 100_000):
            own = e[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own[c]) for c in ("text", "start", "end")], ["text_hash", "start", "end"])

    return brought_together(docs.mapInArrow(index, SCHEMA)).mapInArrow(repeated, "text_hash long, start long, end long")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs`` (``doc_id, text``).

    A null text is empty.  Of equal texts the one with the smallest id stays, a
    null id being the last; rows that repeat both id and text get equal results.
    """
    docs = identified(docs)
    spans = repeated_chunks(docs).groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select("text_hash", "text").join(spans, "text_hash").dropDuplicates(["text_hash"])
    return remaining(docs, remove_spans(texts), copy_bytes=1)


def content_defined_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated chunks leave of every document."""
    return remove_repeated_chunks(spark.read.parquet(f"{data_dir}/documents.parquet"))
