"""Delay-rate reports: share of late departures by carrier and month, and by
origin airport and departure bin, labelled from the lookup tables.

Both are one aggregation over the clean rows with map-side partial
aggregation; the small, fixed lookup tables are joined after the
aggregation, so the join sees one row per group instead of one per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import encoding
from tarmac.plans.preparation import CLEAN_ROWS_SQL, clean
from tarmac.sources import tables

def _late_rates(df: DataFrame, keys: list[str], with_delay: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("label") == 1).alias("late_flights"),
    ]
    if with_delay:
        aggs.append(F.avg("delay").alias("mean_delay"))
    return df.groupBy(*keys).agg(*aggs).withColumn(
        "late_rate", F.col("late_flights") / F.col("flights").cast("double")
    )


def delay_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-departure share and mean delay per carrier and month, with the carrier's name."""
    rates = _late_rates(clean(spark, data_dir), ["carrier", "mon"], with_delay=True)
    names = tables.carriers(spark, data_dir).select("carrier", "carrier_name").dropDuplicates(["carrier"])
    joined = rates.join(names, "carrier", "left")
    return joined.select("carrier", "mon", "carrier_name", "flights", "late_flights", "late_rate", "mean_delay")


def delay_rate_by_origin_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-departure share per origin airport and three-hour departure bin, with the city."""
    binned = encoding.departure_bucketizer().transform(clean(spark, data_dir))
    rates = _late_rates(binned, ["org", "depart_bucket"], with_delay=False)
    cities = tables.airports(spark, data_dir).select("org", "city").dropDuplicates(["org"])
    joined = rates.join(cities, "org", "left")
    return joined.select("org", "depart_bucket", "city", "flights", "late_flights", "late_rate")


DELAY_RATE_BY_CARRIER_MONTH_SQL = CLEAN_ROWS_SQL + """
SELECT c.carrier, c.mon, k.carrier_name, count(*) AS flights, count_if(c.label = 1) AS late_flights,
       count_if(c.label = 1) / count(*) AS late_rate, avg(c.delay) AS mean_delay
FROM clean c LEFT JOIN carriers k ON k.carrier = c.carrier
GROUP BY c.carrier, c.mon, k.carrier_name
"""

DELAY_RATE_BY_ORIGIN_BUCKET_SQL = CLEAN_ROWS_SQL + """
SELECT c.org, CAST(least(floor(c.depart / 3), 7) AS DOUBLE) AS depart_bucket, a.city,
       count(*) AS flights, count_if(c.label = 1) AS late_flights, count_if(c.label = 1) / count(*) AS late_rate
FROM clean c LEFT JOIN airports a ON a.org = c.org
GROUP BY 1, 2, 3
"""
