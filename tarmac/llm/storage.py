"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.workspace import run_folder

#: Spark removes the shuffle files of a query when it ends, not when the driver next collects garbage, and Python gets texts in
#: batches of a few MB: executor and worker each hold a batch, and keep the memory it took.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _frugal(spark: SparkSession) -> Iterator[None]:
    """Let the queries that run meanwhile leave little on disk and in memory."""
    before = {k: spark.conf.get(k) for k in _SETTINGS}
    for k, v in _SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def stored(frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``frame`` to a fresh folder below the cluster's shared folder and read it back.

    Cuts the lineage: what is read later survives the loss of any executor and
    is the same on every read.  With ``by`` the rows are kept in buckets of that column, so that
    joins on it do not shuffle them again.
    """
    spark = frame.sparkSession
    path = run_folder(spark, f"corpus/{name}")
    with _frugal(spark):
        if by is None:
            frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)
        table = f"{name}_{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        frame.write.bucketBy(buckets, by).option("path", path).format("parquet").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry only: the files lie in a folder of their own
    return rows
