"""Jobs that watch the data: drift between months, and what either source of flights lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.operators.drift import drift_by_month
from tarmac.plans import ingest, preparation
from tarmac.sources import tables

NUMBER_INPUTS = ("dom", "dow", "km", "depart", "duration")
CATEGORY_INPUTS = ("carrier", "org", "label")

INPUT_DRIFT_BY_MONTH_SQL = preparation.CLEAN_ROWS_SQL + """,
months AS (SELECT DISTINCT mon FROM clean WHERE mon > (SELECT min(mon) FROM clean)),
numbers AS (
  UNPIVOT (SELECT mon, CAST(dom AS DOUBLE) AS dom, CAST(dow AS DOUBLE) AS dow, km, depart,
                  CAST(duration AS DOUBLE) AS duration FROM clean)
  ON dom, dow, km, depart, duration INTO NAME input VALUE v),
texts AS (
  UNPIVOT (SELECT mon, carrier, org, CAST(label AS VARCHAR) AS label FROM clean)
  ON carrier, org, label INTO NAME input VALUE v),
points AS (
  SELECT m.mon, n.input, n.v, count(*) FILTER (n.mon = m.mon) AS here, count(*) FILTER (n.mon < m.mon) AS before
  FROM months m JOIN numbers n ON n.mon <= m.mon GROUP BY ALL),
steps AS (
  SELECT mon, input, sum(here) OVER up AS h, sum(before) OVER up AS b,
         sum(here) OVER (PARTITION BY mon, input) AS all_h, sum(before) OVER (PARTITION BY mon, input) AS all_b
  FROM points WINDOW up AS (PARTITION BY mon, input ORDER BY v)),
shares AS (
  SELECT m.mon, t.input, t.v, count(*) FILTER (t.mon = m.mon) AS here, count(*) FILTER (t.mon < m.mon) AS before
  FROM months m JOIN texts t ON t.mon <= m.mon GROUP BY ALL),
sizes AS (SELECT mon, input, sum(here) AS all_h, sum(before) AS all_b FROM shares GROUP BY ALL)
SELECT mon, input, max(abs(h / all_h - b / all_b)) AS distance FROM steps GROUP BY ALL
UNION ALL
SELECT mon, input, sum(abs(here / all_h - before / all_b)) / 2 FROM shares JOIN sizes USING (mon, input) GROUP BY ALL
"""


def input_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's flights are from all earlier ones, for every model input and the label.

    A large distance says that a model trained on the earlier months meets other flights now.
    """
    clean = preparation.clean(spark, data_dir)
    return drift_by_month(clean, NUMBER_INPUTS, CATEGORY_INPUTS)


RECONCILE_SOURCES_SQL = f"""
WITH feed AS ({ingest.FLIGHT_CSV_INGEST_SQL}),
once AS (SELECT DISTINCT ON (record_id) mon, dom, carrier, flight, delay FROM flight_records),
r AS (SELECT mon, dom, carrier, flight, count(*) AS n, avg(delay) AS mean FROM once GROUP BY ALL),
f AS (SELECT mon, dom, carrier, flight, count(*) AS n, avg(delay) AS mean FROM feed GROUP BY ALL)
SELECT CASE WHEN r.n IS NULL THEN f.mon ELSE r.mon END AS mon, CASE WHEN r.n IS NULL THEN f.dom ELSE r.dom END AS dom,
       CASE WHEN r.n IS NULL THEN f.carrier ELSE r.carrier END AS carrier,
       CASE WHEN r.n IS NULL THEN f.flight ELSE r.flight END AS flight,
       coalesce(r.n, 0) AS record_rows, coalesce(f.n, 0) AS feed_rows,
       r.mean AS record_mean_delay, f.mean AS feed_mean_delay,
       CASE WHEN f.n IS NULL THEN 'records_only' WHEN r.n IS NULL THEN 'feed_only' ELSE 'both' END AS status
FROM r FULL JOIN f ON r.mon IS NOT DISTINCT FROM f.mon AND r.dom IS NOT DISTINCT FROM f.dom
  AND r.carrier IS NOT DISTINCT FROM f.carrier AND r.flight IS NOT DISTINCT FROM f.flight
"""

FLIGHT_KEY = ("mon", "dom", "carrier", "flight")


def reconcile(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows and mean delays of two sources side by side, for every day, carrier and flight number in either.

    One grouping over both sources instead of a join: each is summed before it is shuffled,
    and a missing carrier meets a missing carrier, never an empty text.
    """
    both = records.select(*FLIGHT_KEY, "delay", F.lit(True).alias("recorded")).unionByName(feed.select(*FLIGHT_KEY, "delay", F.lit(False).alias("recorded")))
    recorded = F.col("recorded")
    status = F.when(F.col("feed_rows") == 0, "records_only").when(F.col("record_rows") == 0, "feed_only").otherwise("both")
    return (
        both.groupBy(*FLIGHT_KEY)
        .agg(
            F.count_if(recorded).alias("record_rows"),
            F.count_if(~recorded).alias("feed_rows"),
            F.avg(F.when(recorded, F.col("delay"))).alias("record_mean_delay"),
            F.avg(F.when(~recorded, F.col("delay"))).alias("feed_mean_delay"),
        )
        .withColumn("status", status)
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flight records, each once, with all valid rows of the second feed."""
    records = cleaning.one_per_record(tables.flight_records(spark, data_dir).select("record_id", *FLIGHT_KEY, "delay"))
    return reconcile(records, ingest.run_feed_ingest(spark, data_dir).parsed)
