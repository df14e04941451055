"""Typed readers for the flight tables.

Each table is read with an explicit schema, so no inference pass runs and a
column of the wrong type fails loudly instead of silently changing meaning.
Readers return lazy DataFrames: Catalyst pushes filters and column pruning
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHT_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("mon", T.IntegerType()),
        T.StructField("dom", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("flight", T.IntegerType()),
        T.StructField("org", T.StringType()),
        T.StructField("mile", T.IntegerType()),
        T.StructField("depart", T.DoubleType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("delay", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

FLIGHT_FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

DELAY_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("delay", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

CARRIERS = T.StructType(
    [
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("operating_since", T.DateType()),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("org", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

SCHEMAS = {
    "flight_records": FLIGHT_RECORDS,
    "flight_feed": FLIGHT_FEED,
    "delay_updates": DELAY_UPDATES,
    "carriers": CARRIERS,
    "airports": AIRPORTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the flight tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_feed")


def delay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delay_updates")


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carriers")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")
