"""Upserting late delay reports into flight records.

For each record the winning report is the latest one (largest ``reported_at``,
ties to the larger ``update_id``).  Picking it is a ``max`` over a struct --
commutative, associative and idempotent -- so applying reports twice, in any
order, or in several batches gives the same result, and the aggregation
combines map-side so a record with many reports never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import late_label

WINNER_COLUMNS = ("record_id", "reported_at", "update_id", "delay")


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per record: the winning report's ``reported_at, update_id, delay``."""
    best = F.max(F.struct("reported_at", "update_id", "delay")).alias("w")
    return reports.groupBy("record_id").agg(best).select(
        "record_id", "w.reported_at", "w.update_id", "w.delay"
    )


def known_and_unknown(reports: DataFrame, record_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into those for existing records and those to quarantine."""
    keys = record_ids.select("record_id").distinct()
    known = reports.join(keys, "record_id", "left_semi")
    unknown = reports.join(keys, "record_id", "left_anti")
    return known, unknown


def apply_reports(records_once: DataFrame, winners: DataFrame) -> DataFrame:
    """``record_id, delay, label, last_update_id`` after applying the winning reports.

    ``records_once`` has one row per record with its own ``delay``; a record with
    a winning report takes that report's delay (NULL withdraws the value).
    """
    w = winners.select(
        "record_id", F.col("delay").alias("w_delay"), F.col("update_id").alias("last_update_id")
    )
    joined = records_once.select("record_id", "delay").join(w, "record_id", "left")
    delay = F.when(F.col("last_update_id").isNotNull(), F.col("w_delay")).otherwise(F.col("delay"))
    return joined.select(
        "record_id",
        delay.cast("int").alias("delay"),
        late_label(delay).alias("label"),
        "last_update_id",
    )


def with_merged_delay(records_once: DataFrame, winners: DataFrame) -> DataFrame:
    """All record columns, with ``delay`` replaced by the merged delay."""
    w = winners.select("record_id", F.col("delay").alias("w_delay"), F.col("update_id").alias("w_id"))
    joined = records_once.join(w, "record_id", "left")
    delay = F.when(F.col("w_id").isNotNull(), F.col("w_delay")).otherwise(F.col("delay"))
    return joined.withColumn("delay", delay.cast("int")).drop("w_delay", "w_id")
