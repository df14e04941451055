"""Streaming sources over Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources import tables


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files, oldest first.

    A table stored as a folder streams its files as they appear; a table stored
    as a single file is picked out of ``data_dir`` by name.
    """
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
