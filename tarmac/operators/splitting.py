"""Reproducible train/test splits and cross-validation folds.

A keyed split hashes the record number, so a record's side never depends on
partitioning, ordering or the run -- the property a random split lacks.  Folds
use the same hash with another salt, so they are independent of the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import keyed_hash, keyed_split

SPLIT_SALT = "43:"
FOLD_SALT = "fold:"


def with_split(
    df: DataFrame, key: str = "record_id", salt: str = SPLIT_SALT, train_fraction: float = 0.8
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the key alone."""
    return df.withColumn("split", keyed_split(key, salt, train_fraction))


def with_folds(df: DataFrame, k: int, key: str = "record_id", salt: str = FOLD_SALT) -> DataFrame:
    """Add ``fold`` in ``[0, k)`` from the key alone."""
    return df.withColumn("fold", (keyed_hash(key, salt) % k).cast("int"))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 43, order_by: str = "record_id") -> DataFrame:
    """Seeded random split labelled 'train'/'test', for data without a stable key.

    Like ``DataFrame.randomSplit`` it sorts each partition before drawing, so a
    rerun on the same layout gives the same split; unlike two ``randomSplit``
    branches it reads its input once.  Membership still depends on the
    partitioning; prefer :func:`with_split` when a key exists.
    """
    cut = weights[0] / float(sum(weights))
    drawn = df.sortWithinPartitions(order_by).withColumn("__u", F.rand(seed))
    return drawn.withColumn("split", F.when(F.col("__u") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("__u")


def split_ratio(split_rows: DataFrame) -> DataFrame:
    """``train_rows, total_rows, ratio`` of a table with a ``split`` column."""
    return split_rows.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("ratio", F.try_divide(F.col("train_rows").cast("double"), F.col("total_rows")))
