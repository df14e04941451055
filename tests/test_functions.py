"""Edge cases of the column expressions, on small tables built here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import bucket_index, indicator_array, keyed_hash, keyed_split, late_label, miles_to_km


def test_miles_to_km_rounds_exact_decimal_half_away_from_zero(spark):
    df = spark.createDataFrame([(0,), (1,), (100,), (2500,), (25000,), (75000,), (None,), (-25000,)], "mile int")
    got = [r.km for r in df.select(miles_to_km("mile").alias("km")).collect()]
    assert got == [0.0, 2.0, 161.0, 4023.0, 40234.0, 120701.0, None, -40234.0]


def test_late_label_keeps_unknown_delay_unknown(spark):
    df = spark.createDataFrame([(-3,), (14,), (15,), (None,), (300,)], "delay int")
    got = [r.label for r in df.select(late_label("delay").alias("label")).collect()]
    assert got == [0, 0, 1, None, 1]


def test_bucket_index_bins_and_closed_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.99,), (3.0,), (21.0,), (24.0,), (None,)], "d double")
    got = [r.b for r in df.select(bucket_index("d").alias("b")).collect()]
    assert got == [0.0, 0.0, 1.0, 7.0, 7.0, None]


@pytest.mark.parametrize("bad", [-0.01, 24.01, float("nan")])
def test_bucket_index_rejects_values_outside_the_day(spark, bad):
    df = spark.createDataFrame([(bad,)], "d double")
    with pytest.raises(Exception):
        df.select(bucket_index("d")).collect()


def test_indicator_array_drops_the_last_level(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "i int")
    got = [r.v for r in df.select(indicator_array("i", 3).alias("v")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    one = [r.v for r in df.limit(1).select(indicator_array("i", 1).alias("v")).collect()]
    assert one == [[]]


def test_keyed_hash_matches_md5_prefix(spark):
    ids = [1, 42, 7300000001256, -5]
    df = spark.createDataFrame([(i,) for i in ids], "record_id long")
    got = [r.h for r in df.select(keyed_hash("record_id", "43:").alias("h")).collect()]
    want = [int(hashlib.md5(f"43:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    assert got == want


def test_keyed_split_depends_on_the_key_only(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id")
    one = df.repartition(1).select("record_id", keyed_split("record_id").alias("s"))
    many = df.repartition(7).select("record_id", keyed_split("record_id").alias("s"))
    assert sorted(one.collect()) == sorted(many.collect())
    share = one.agg(F.avg((F.col("s") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.03


def test_random_split_is_whole_disjoint_and_repeatable(spark):
    from tarmac.operators.splitting import random_split

    df = spark.range(0, 4000).withColumnRenamed("id", "record_id").repartition(4, "record_id")
    a = random_split(df).collect()
    b = random_split(df).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.record_id for r in a) == list(range(4000))
    share = sum(r.split == "train" for r in a) / 4000
    assert abs(share - 0.8) <= 4 / 4000 ** 0.5
