"""Misspelt carrier and origin codes, traced back to the listed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.operators import cleaning
from tarmac.sources import tables

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STANDARDISE_CODES_SQL = r"""
WITH once AS (SELECT DISTINCT ON (record_id) carrier, org FROM flight_records),
stored AS (
  SELECT 'carrier' AS field, carrier AS v, count(*) AS records FROM once WHERE carrier IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'org', org, count(*) FROM once WHERE org IS NOT NULL GROUP BY ALL),
listed AS (SELECT 'carrier' AS field, carrier AS code FROM carriers UNION ALL SELECT 'org', org FROM airports),
short AS (
  SELECT *, translate(regexp_extract(v, '^[ \t\n\r]*([^ \t\n\r]*)', 1),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS s FROM stored)
SELECT field, v AS stored_value, records,
       CASE WHEN (field, v) IN (SELECT (field, code) FROM listed) THEN v WHEN (field, s) IN (SELECT (field, code) FROM listed) THEN s END AS listed_code,
       CASE WHEN (field, v) IN (SELECT (field, code) FROM listed) THEN 'listed'
            WHEN (field, s) IN (SELECT (field, code) FROM listed) THEN 'corrected' ELSE 'unlisted' END AS status
FROM short
"""


def short_code(value: Column) -> Column:
    """The first word of a stored code with a-z in upper case, which drops stray spaces and notes."""
    return F.translate(F.regexp_extract(value, r"^[ \t\n\r]*([^ \t\n\r]*)", 1), _LOWER, _UPPER)


def trace_codes(records: DataFrame, listed: DataFrame) -> DataFrame:
    """``field, stored_value, records, listed_code, status`` for every carrier and origin in ``records``.

    ``listed`` has ``field, code``.  A listed value stays as it is; another is corrected if its short form is listed.
    """
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("stored_value")) for c in ("carrier", "org")]))
    values = records.select(fields.alias("f")).select("f.*").where("stored_value is not null")
    values = values.groupBy("field", "stored_value").agg(F.count("*").alias("records")).withColumn("short", short_code(F.col("stored_value")))
    codes = listed.distinct()
    same = codes.select("field", F.col("code").alias("stored_value"), F.lit(True).alias("is_listed"))
    near = codes.select("field", F.col("code").alias("short"), F.lit(True).alias("is_near"))
    joined = values.join(same, ["field", "stored_value"], "left").join(near, ["field", "short"], "left")
    return joined.select(
        "field",
        "stored_value",
        "records",
        F.when(F.col("is_listed"), F.col("stored_value")).when(F.col("is_near"), F.col("short")).alias("listed_code"),
        F.when(F.col("is_listed"), "listed").when(F.col("is_near"), "corrected").otherwise("unlisted").alias("status"),
    )


def standardise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace all stored codes, and write the flight records with listed codes in place of corrected ones."""
    folder = workspace.run_folder(spark, "standardise_codes")
    records = cleaning.one_per_record(tables.flight_records(spark, data_dir))
    listed = tables.carriers(spark, data_dir).select(F.lit("carrier").alias("field"), F.col("carrier").alias("code"))
    listed = listed.union(tables.airports(spark, data_dir).select(F.lit("org"), "org"))
    trace_codes(records, listed).write.parquet(folder + "/codes")
    codes = spark.read.parquet(folder + "/codes")
    fixed = records
    for c in ("carrier", "org"):
        wrong = codes.where((F.col("field") == c) & (F.col("status") == "corrected")).select(F.col("stored_value").alias(c), "listed_code")
        fixed = fixed.join(wrong, c, "left").withColumn(c, F.coalesce("listed_code", c)).drop("listed_code")
    fixed.select(records.columns).write.parquet(folder + "/flight_records")
    return codes
