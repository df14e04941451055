"""What remains of texts when spans of their bytes are removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEFT = "text_hash long, n_removed long, n_spans long, kept_sha256 string"


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the spans ``[start, end)`` cover together."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text, text_hash``: id and hash tell rows apart even where ids repeat; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def remove_spans(texts: DataFrame) -> DataFrame:
    """Columns ``LEFT`` for rows ``text_hash, text, spans`` (an array of ``start, end`` in bytes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                raw, spans = text.as_py().encode(), spans.values.flatten()
                start, end = merged(*(np.asarray(x) for x in spans))
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(raw)]
                kept = b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                out.append((len(raw) - len(kept), len(start), hashlib.sha256(kept).hexdigest()))
            columns = zip(*out, strict=True) if out else ((),) * 3
            columns = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["text_hash"], *columns], [f.split()[0] for f in LEFT.split(", ")])

    return texts.select("text_hash", "text", "spans").mapInArrow(cut, LEFT)


def remaining(docs: DataFrame, cut: DataFrame, copy_bytes: int) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs`` (see ``identified``).

    ``cut`` has the columns ``LEFT`` for texts that lose spans where they first
    occur.  A later copy of a text of at least ``copy_bytes`` bytes is removed whole.
    """
    first = docs.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    rows = docs.select("doc_id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    copy = ~F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("n_bytes") >= copy_bytes)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    return rows.join(first, "text_hash").join(cut, "text_hash", "left").select(
        "doc_id",
        "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", zero)).alias("n_removed"),
        F.when(copy, one).otherwise(F.coalesce("n_spans", zero)).alias("n_spans"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )
