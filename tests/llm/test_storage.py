"""Intermediate tables: what they leave on disk, and joins on their buckets."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def shuffle_files(spark) -> int:
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(found.apply(i).getName().endswith(".data") for i in range(found.size()))


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "groups")
    assert rows.count() == 10
    assert shuffle_files(spark) <= before + 1  # the count's own


def test_joins_on_the_bucket_column_leave_the_table_where_it_is(spark):
    tables = spark.catalog.listTables()
    rows = stored(spark.range(1000).select(F.col("id").alias("k"), F.lit("text").alias("text")), "texts", by="k")
    assert spark.catalog.listTables() == tables
    joined = spark.range(0, 2000, 2).withColumnRenamed("id", "k").hint("merge").join(rows, "k")
    assert joined.count() == 500
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_python_gets_long_texts_in_batches_of_a_few_megabytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("text"), 2500).alias("text"))
    found = stored(texts.mapInArrow(sizes, "size long"), "sizes").agg(F.sum("size").alias("all"), F.max("size").alias("most")).first()
    assert found["all"] >= 20_000_000 and found["most"] < 5_000_000
