"""Late delay reports: merge them into the flight records and retrain on the result.

Reports arrive after the flights and correct or fill a record's delay.  The
merge keeps, per record, only the winning report (latest ``reported_at``, ties
to the larger ``update_id``), publishes the winners as a versioned table and
quarantines reports for unknown records.  Because the winner is a ``max``, the
merge can be re-run or fed the same reports again without changing its result.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.models import classifiers
from tarmac.operators import cleaning, merge, metrics
from tarmac.plans import preparation
from tarmac.sources import tables, versioned

log = logging.getLogger(__name__)

MERGE_DELAY_UPDATES_SQL = """
WITH once AS (SELECT DISTINCT record_id, delay FROM flight_records),
win AS (
  SELECT record_id, arg_max_null(delay, (reported_at, update_id)) AS w_delay,
         arg_max(update_id, (reported_at, update_id)) AS w_id
  FROM delay_updates GROUP BY record_id)
SELECT o.record_id,
       CAST(CASE WHEN w.w_id IS NOT NULL THEN w.w_delay ELSE o.delay END AS INTEGER) AS delay,
       CAST(CASE WHEN (CASE WHEN w.w_id IS NOT NULL THEN w.w_delay ELSE o.delay END) >= 15 THEN 1
                 WHEN (CASE WHEN w.w_id IS NOT NULL THEN w.w_delay ELSE o.delay END) < 15 THEN 0 END AS INTEGER) AS label,
       w.w_id AS last_update_id
FROM once o LEFT JOIN win w USING (record_id)
"""


@dataclass
class MergeRun:
    merged: DataFrame
    winners: DataFrame
    quarantine: DataFrame
    path: str


def upsert_reports(spark: SparkSession, table_dir: str, reports: DataFrame, version: int) -> DataFrame:
    """Fold ``reports`` into the winners table at ``table_dir`` as ``version``.

    The new snapshot is the per-record winner over the previous snapshot and the
    new reports; only records with reports are stored, not the whole flight table.
    """
    previous = versioned.latest_before(spark, table_dir, version)
    incoming = reports.select(*merge.WINNER_COLUMNS)
    if previous is not None:
        incoming = incoming.unionByName(
            versioned.read_version(spark, table_dir, previous).select(*merge.WINNER_COLUMNS)
        )
    versioned.write_version(merge.latest_reports(incoming), table_dir, version)
    return versioned.read_version(spark, table_dir, version)


def run_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> MergeRun:
    """Merge all delay reports of ``data_dir`` into its flight records.

    Writes the winners table and the quarantine of reports for unknown records
    below ``output_dir`` (a fresh run folder by default) as new versions; running
    again into the same folder gives the same rows.
    """
    path = output_dir or workspace.run_folder(spark, "merge_delay_updates")
    records = cleaning.one_per_record(tables.flight_records(spark, data_dir).select("record_id", "delay"))
    reports = tables.delay_updates(spark, data_dir)
    known, unknown = merge.known_and_unknown(reports, records)
    existing = versioned.complete_versions(spark, path + "/winners")
    version = (existing[-1] + 1) if existing else 1
    versioned.write_version(unknown.withColumn("reason", F.lit("unknown_record")), path + "/quarantine", version)
    winners = upsert_reports(spark, path + "/winners", known, version)
    merged = merge.apply_reports(records, winners)
    return MergeRun(merged, winners, versioned.read_version(spark, path + "/quarantine", version), path)


def merge_delay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its latest known delay, label and the report that set it."""
    return run_merge(spark, data_dir).merged


def refreshed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of the flight records after merging all delay reports.

    Records whose merged delay is NULL drop out; records that gained a delay join.
    """
    run = run_merge(spark, data_dir)
    records = cleaning.one_per_record(tables.flight_records(spark, data_dir))
    return cleaning.clean_rows(merge.with_merged_delay(records, run.winners))


def retrain_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit default logistic regression on the classification set rebuilt after merging reports.

    The refreshed prepared set is written before fitting.
    """
    table, encoders = preparation.build_classification_set(refreshed_rows(spark, data_dir))
    prepared = preparation.write_prepared(spark, "retrain_with_updates", table, encoders, None)
    coefficients = classifiers.logistic_coefficients(classifiers.fit_logistic(prepared.train()))
    counts = prepared.table.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return metrics.one_row_join(coefficients, counts)
