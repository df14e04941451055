"""What was known about a group of rows before a given day.

An as-of aggregation: every row asks for sums over the rows of its group that had arrived before its own day began.
Days are whole, so arrivals are first summed per group and day; a running total over the days of a group
then answers all its rows at once.  However many rows a group has, only its days are sorted together, and
no row is ever paired with another.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: All flights fall in this year.
FLIGHT_YEAR = 2026


def flight_day(mon: str = "mon", dom: str = "dom", year: int = FLIGHT_YEAR) -> Column:
    """Days since 1970 of a flight's date; NULL when month and day form no date."""
    return F.unix_date(F.concat_ws("-", F.lit(year), F.col(mon), F.col(dom)).try_cast("date"))


def arrival_day(at: str) -> Column:
    """Days since 1970 of a timestamp, in UTC whatever the session's time zone."""
    return F.floor(F.unix_seconds(F.col(at)) / 86400).cast("int")


def known_before(rows: DataFrame, by: Sequence[str], day: str, arrived: str, sums: Sequence[str]) -> DataFrame:
    """Add ``prior_rows`` and ``prior_<name>`` for each of ``sums``: over the group's other rows that arrived before ``day``.

    ``day`` and ``arrived`` are day numbers.  A row without a ``day``, or with a NULL in ``by``, knows nothing (0), but a
    row without a ``day`` still counts for others.
    """
    by, names = list(by), ["rows", *sums]
    values = rows.withColumn("rows", F.lit(1))
    arrivals = values.groupBy(*by, F.col(arrived).alias("_day")).agg(*[F.sum(c).cast("long").alias(c) for c in names])
    asked = rows.where(F.col(day).isNotNull()).select(*by, F.col(day).alias("_day"), *[F.lit(0).cast("long").alias(c) for c in names])
    days = arrivals.unionByName(asked.distinct()).groupBy(*by, "_day").agg(*[F.sum(c).alias(c) for c in names])
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(*by, F.col("_day").alias(day), *[F.sum(c).over(earlier).alias(f"_{c}") for c in names])
    # A row that arrived before its own day is among the arrivals, but no part of its own history.
    own = F.coalesce(F.col(arrived) < F.col(day), F.lit(False))
    prior = [(F.coalesce(f"_{c}", F.lit(0)) - F.when(own & F.col(f"_{c}").isNotNull(), F.col(c)).otherwise(0)).alias(f"prior_{c}") for c in names]
    return values.join(known, [*by, day], "left").select(*rows.columns, *prior)
