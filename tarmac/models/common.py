"""Helpers shared by the classifiers and regressors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = "features"
#: Tree learners keep their rows as JVM objects, about 300 bytes each, and a task reads a whole partition of them again and again.
ROWS_PER_TASK = 100_000


def with_vectors(df: DataFrame, features: str = FEATURES) -> DataFrame:
    """Turn an ``ARRAY<DOUBLE>`` feature column into an ML vector, in place.

    Vectors built this way carry no category metadata, so tree learners treat
    every slot as an ordered number.
    """
    if isinstance(df.schema[features].dataType, T.ArrayType):
        return df.withColumn(features, array_to_vector(F.col(features)))
    return df


def in_small_partitions(rows: DataFrame, key: str = "record_id") -> DataFrame:
    """``rows`` in partitions of about ``ROWS_PER_TASK`` rows, however large the files are that hold them.

    They are dealt out and sorted by ``key``, so that every run finds the same rows in the same places.
    """
    wanted = 1 + rows.count() // ROWS_PER_TASK
    if wanted <= rows.rdd.getNumPartitions():
        return rows
    return rows.repartition(wanted, key).sortWithinPartitions(key)


def class1_probability(probability: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(probability))[1]


def small_frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A DataFrame of model metadata (coefficients, importances, trees).

    Only model parameters -- never data rows -- go through here; their number is
    the model's width, not the table's length.
    """
    return spark.createDataFrame(rows, schema)
