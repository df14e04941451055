"""Batch ingest of the comma-separated flight feed into a typed table.

One pass classifies every line and writes a single table partitioned by
outcome: the ``outcome=parsed`` partition is the parsed flight table, the
``outcome=quarantined`` partition keeps malformed lines with file, line number
and reason, and ``outcome=ignored`` records the skipped headers, comments and
empty lines.  Counts of lines read, parsed, ignored and quarantined are then
read from the written table (Parquet footers), not by parsing again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.sources import feed, tables

log = logging.getLogger(__name__)


@dataclass
class IngestRun:
    parsed: DataFrame
    quarantine: DataFrame
    counts: dict
    path: str


def ingest_lines(lines: DataFrame, path: str) -> IngestRun:
    """Parse feed lines (``file_name, line`` and perhaps ``line_no``) and write them all to ``path``."""
    spark = lines.sparkSession
    place = [c for c in ("file_name", "line_no") if c in lines.columns]
    classified = feed.parse_lines(lines)
    classified.select(*place, *feed.FEED_COLUMNS, "reason", "line", "outcome").write.partitionBy("outcome").parquet(path)
    written = spark.read.parquet(path)
    by_outcome = {
        r["outcome"]: r["n"]
        for r in written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    counts = {
        "read": sum(by_outcome.values()),
        "parsed": by_outcome.get(feed.PARSED, 0),
        "ignored": by_outcome.get(feed.IGNORED, 0),
        "quarantined": by_outcome.get(feed.QUARANTINED, 0),
    }
    log.info("feed lines written to %s: %s", path, counts)
    parsed = written.where(F.col("outcome") == feed.PARSED).select(*place, *feed.FEED_COLUMNS)
    quarantine = written.where(F.col("outcome") == feed.QUARANTINED).select(*place, "reason", "line")
    return IngestRun(parsed, quarantine, counts, path)


def run_feed_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> IngestRun:
    """Ingest the table of feed lines in ``data_dir``."""
    return ingest_lines(tables.flight_feed(spark, data_dir), output_dir or workspace.run_folder(spark, "flight_csv_ingest"))


def ingest_csv_files(spark: SparkSession, paths: str | list[str], output_dir: str | None = None) -> IngestRun:
    """Ingest delivered feed files; every line is parsed, ignored or quarantined."""
    return ingest_lines(feed.read_files(spark, paths), output_dir or workspace.run_folder(spark, "csv_files"))


def flight_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed lines of ``data_dir`` into typed rows; write parsed and quarantined lines."""
    return run_feed_ingest(spark, data_dir).parsed


FLIGHT_CSV_INGEST_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM flight_feed),
f AS (
  SELECT file_name, line_no, t, string_split(t, ',') AS p FROM l
  WHERE t <> '' AND NOT starts_with(t, '#') AND lower(t) <> 'mon,dom,dow,carrier,flight,org,mile,depart,duration,delay'),
v AS (
  SELECT file_name, line_no, len(p) AS n,
         list_transform(p, lambda x: CASE WHEN x = '' OR x = 'NA' THEN NULL ELSE x END) AS q
  FROM f),
typed AS (
  SELECT file_name, line_no, n, q,
         TRY_CAST(q[1] AS INTEGER) AS mon, TRY_CAST(q[2] AS INTEGER) AS dom, TRY_CAST(q[3] AS INTEGER) AS dow,
         q[4] AS carrier, TRY_CAST(q[5] AS INTEGER) AS flight, q[6] AS org, TRY_CAST(q[7] AS INTEGER) AS mile,
         TRY_CAST(q[8] AS DOUBLE) AS depart, TRY_CAST(q[9] AS INTEGER) AS duration, TRY_CAST(q[10] AS INTEGER) AS delay
  FROM v WHERE n = 10)
SELECT file_name, line_no, mon, dom, dow, carrier, flight, org, mile, depart, duration, delay
FROM typed
WHERE (q[1] IS NULL OR (regexp_matches(q[1], '^[+-]?[0-9]+$') AND mon IS NOT NULL))
  AND (q[2] IS NULL OR (regexp_matches(q[2], '^[+-]?[0-9]+$') AND dom IS NOT NULL))
  AND (q[3] IS NULL OR (regexp_matches(q[3], '^[+-]?[0-9]+$') AND dow IS NOT NULL))
  AND (q[5] IS NULL OR (regexp_matches(q[5], '^[+-]?[0-9]+$') AND flight IS NOT NULL))
  AND (q[7] IS NULL OR (regexp_matches(q[7], '^[+-]?[0-9]+$') AND mile IS NOT NULL))
  AND (q[8] IS NULL OR (regexp_matches(q[8], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') AND depart IS NOT NULL))
  AND (q[9] IS NULL OR (regexp_matches(q[9], '^[+-]?[0-9]+$') AND duration IS NOT NULL))
  AND (q[10] IS NULL OR (regexp_matches(q[10], '^[+-]?[0-9]+$') AND delay IS NOT NULL))
"""
