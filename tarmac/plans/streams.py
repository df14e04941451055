"""Streaming jobs over the flight tables, each run into a fresh output folder.

To resume a job across runs, call the functions in :mod:`tarmac.streaming.jobs`
with the same output folder; these wrappers start a new one each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import workspace
from tarmac.plans.scoring import published_duration_model
from tarmac.streaming import jobs


def stream_ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight records into the cleaned table, once per record."""
    return jobs.ingest_flights(spark, data_dir, workspace.run_folder(spark, "stream_ingest_flights"))


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed lines into parsed rows and quarantined lines, each line once."""
    return jobs.ingest_feed(spark, data_dir, workspace.run_folder(spark, "stream_feed_ingest"))


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight records through the published duration model."""
    pipeline = published_duration_model(spark, data_dir)
    return jobs.score_flights(spark, data_dir, pipeline, workspace.run_folder(spark, "stream_score_flights"))


def stream_merge_delay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delay reports and upsert them into the merged flight table."""
    return jobs.merge_delay_updates(spark, data_dir, workspace.run_folder(spark, "stream_merge_delay_updates"))


def stream_daily_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight records into per-carrier, per-UTC-day late-departure counts."""
    return jobs.daily_delay_rate(spark, data_dir, workspace.run_folder(spark, "stream_daily_delay_rate"))


STREAM_DAILY_DELAY_RATE_SQL = """
WITH once AS (SELECT DISTINCT * FROM flight_records),
clean AS (
  SELECT carrier, CAST(timezone('UTC', recorded_at) AS DATE) AS day,
         CASE WHEN delay >= 15 THEN 1 ELSE 0 END AS label
  FROM once
  WHERE delay IS NOT NULL AND mon IS NOT NULL AND dom IS NOT NULL AND dow IS NOT NULL
    AND carrier IS NOT NULL AND org IS NOT NULL AND mile IS NOT NULL AND depart IS NOT NULL
    AND duration IS NOT NULL AND NOT isnan(depart) AND depart >= 0 AND depart <= 24)
SELECT carrier, day, count(*) AS flights, count_if(label = 1) AS late_flights,
       count_if(label = 1) / count(*) AS late_rate
FROM clean GROUP BY carrier, day
"""
