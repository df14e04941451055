"""Cleaning and profiling of raw flight records.

Raw records may repeat (the same ``record_id`` delivered again later, with the
same values), miss values, or carry departure hours outside the day.  The
operators here classify each record once, derive the model columns (distance in
kilometres and the late-departure label) and profile the table, each in a
single pass over the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import late_label, miles_to_km

KEY = "record_id"

# Columns that must be present for a record to be usable for training.
REQUIRED_INPUTS = ("mon", "dom", "dow", "carrier", "org", "mile", "depart", "duration")

# Columns of a clean row, in output order.
CLEAN_COLUMNS = (
    "record_id",
    "mon",
    "dom",
    "dow",
    "carrier",
    "org",
    "depart",
    "duration",
    "delay",
    "km",
    "label",
)

# Status values a record can get during cleaning.
CLEAN = "clean"
MISSING_DELAY = "missing_delay"
INCOMPLETE = "incomplete"
OUT_OF_RANGE = "out_of_range"


def one_per_record(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep one row per key.  Rows sharing a key are identical copies, so any one will do.

    The deduplication is a hash aggregate on the key with map-side combining,
    so copies meet early and no key can hold more than its copies.
    """
    return df.dropDuplicates([key])


def record_status(
    delay: str = "delay", inputs: Sequence[str] = REQUIRED_INPUTS, depart: str = "depart"
) -> Column:
    """Why a record is (not) usable: clean, missing_delay, incomplete or out_of_range."""
    missing = F.lit(False)
    for c in inputs:
        missing = missing | F.col(c).isNull()
    missing = missing | F.isnan(F.col(depart))
    d = F.col(depart)
    return (
        F.when(F.col(delay).isNull(), F.lit(MISSING_DELAY))
        .when(missing, F.lit(INCOMPLETE))
        .when((d < 0.0) | (d > 24.0), F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(CLEAN))
    )


def is_clean(delay: str = "delay", inputs: Sequence[str] = REQUIRED_INPUTS) -> Column:
    """Predicate form of ``record_status() == 'clean'`` that Parquet can partly push down."""
    cond = F.col(delay).isNotNull()
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    d = F.col("depart")
    return cond & ~F.isnan(d) & (d >= 0.0) & (d <= 24.0)


def derive_model_columns(df: DataFrame) -> DataFrame:
    """Replace ``mile`` by whole kilometres and add the late-departure label."""
    return df.withColumn("km", miles_to_km("mile")).withColumn("label", late_label("delay"))


def clean_rows(records: DataFrame) -> DataFrame:
    """One complete row per record with ``km`` and ``label``: the training population.

    The filter runs before the deduplication so only usable rows are shuffled.
    """
    kept = one_per_record(records.where(is_clean()))
    return derive_model_columns(kept).select(*CLEAN_COLUMNS)


def classify_records(records: DataFrame) -> DataFrame:
    """Every record once, with its cleaning ``status`` and the derived model columns."""
    once = one_per_record(records)
    return derive_model_columns(once).withColumn("status", record_status())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating-point column."""
    return df.na.drop(how="any")


def null_profile(df: DataFrame) -> DataFrame:
    """NULL and NaN counts of every column, computed in one aggregate pass.

    Returns one row per column: ``column_name, null_count, nan_count, total_rows``.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    names = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"__x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__x{i}"))
        names.append(field.name.lower())
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"__n{i}").alias("null_count"),
                    F.col(f"__x{i}").alias("nan_count"),
                )
                for i, n in enumerate(names)
            ]
        )
    ).alias("r")
    return wide.select(rows, F.col("__total").alias("total_rows")).select(
        "r.column_name", "r.null_count", "r.nan_count", "total_rows"
    )


def audit(records: DataFrame) -> DataFrame:
    """Counts the preparation step reports, from one shuffle on ``record_id``.

    ``raw_rows`` and ``missing_delay`` count rows (copies included); the other
    counts are over distinct records.  ``distinct_records`` equals the records
    with a missing delay plus the incomplete, out-of-range and clean records.
    """
    per_record = records.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(record_status()).alias("status"),
    )
    return per_record.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.coalesce(
            F.sum(F.when(F.col("status") == MISSING_DELAY, F.col("copies"))), F.lit(0)
        ).cast("bigint").alias("missing_delay"),
        F.count_if(F.col("status") == INCOMPLETE).alias("incomplete_records"),
        F.count_if(F.col("status") == OUT_OF_RANGE).alias("out_of_range_records"),
        F.count_if(F.col("status") == CLEAN).alias("clean_rows"),
    )
