"""Send fixed-width numpy records between tasks, grouped by a hash.

Records travel as binary blobs, one per bucket and stretch of input: Spark shuffles
them, and no record pays for a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.textbytes import mixed

SCHEMA = "bucket int, entries binary"


def n_buckets(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, so that partitions even out."""
    return 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucketed(entries: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The entries as one row per bucket; equal hashes share one."""
    bucket = (mixed(hashes) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    own, begin = np.unique(bucket[order], return_index=True)
    blobs = [e.tobytes() for e in np.split(entries[order], begin[1:])] if len(own) else []
    return pa.RecordBatch.from_arrays([pa.array(own), pa.array(blobs, pa.binary())], ["bucket", "entries"])


def brought_together(rows: DataFrame) -> DataFrame:
    """Rows of ``SCHEMA`` with each bucket in one partition."""
    return rows.repartition("bucket").select("entries")


def gathered(batches: Iterable[pa.RecordBatch], kind: list[tuple[str, str]]) -> np.ndarray:
    """All entries of a partition."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(e.as_py(), kind) for b in batches for e in b["entries"])])
