"""How far the rows of one month differ from all earlier ones.

Rows are reduced to counts per month, input and value; both distances are exact sums over these counts,
so no bins are needed and a popular value costs as much as a rare one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.running import running_totals


def _against_earlier(rows: DataFrame, inputs: Sequence[str], kind: str, months: list[int], month: str) -> DataFrame:
    """``mon, input, value, here, before``: rows with a value in each month but the first, and in all earlier months."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast(kind).alias("value")) for c in inputs]))
    counts = rows.select(F.col(month).alias("mon"), values.alias("v")).groupBy("mon", "v.input", "v.value").agg(F.count("*").alias("n"))
    by_month = counts.groupBy("input", "value").agg(F.collect_list(F.struct("mon", "n")).alias("seen"))
    spread = by_month.select("input", "value", "seen", F.explode(F.array(*[F.lit(m) for m in months[1:]])).alias("mon"))
    total = lambda chosen: F.aggregate(F.filter("seen", chosen), F.lit(0).cast("long"), lambda t, s: t + s["n"])
    both = spread.select(
        "mon", "input", "value", total(lambda s: s["mon"] == F.col("mon")).alias("here"), total(lambda s: s["mon"] < F.col("mon")).alias("before")
    )
    return both.where("here + before > 0")


def drift_by_month(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], month: str = "mon") -> DataFrame:
    """``mon, input, distance`` between each month and all earlier months together, for every month but the first.

    For ``numbers`` it is the largest difference between the two cumulative distributions
    (Kolmogorov-Smirnov), for ``categories`` half the summed difference between the shares of each value
    (total variation).  A NULL is a value like any other.
    """
    months = sorted(r[0] for r in rows.select(month).distinct().collect())  # 12 at most
    if len(months) < 2:
        return rows.sparkSession.createDataFrame([], "mon int, input string, distance double")
    share = lambda n, of: F.try_divide(F.col(n).cast("double"), F.col(of))
    ends = running_totals(_against_earlier(rows, numbers, "double", months, month), ["mon", "input"], "value", ["here", "before"])
    texts = _against_earlier(rows, categories, "string", months, month)
    sizes = texts.where(F.col("input") == categories[0]).groupBy("mon").agg(F.sum("here").alias("all_here"), F.sum("before").alias("all_before"))

    up_to = ends.select("mon", "input", (F.col("here") + F.col("here_before")).alias("here"), (F.col("before") + F.col("before_before")).alias("before"))
    gap = F.abs(share("here", "all_here") - share("before", "all_before"))
    largest = up_to.join(sizes, "mon").groupBy("mon", "input").agg(F.max(gap).alias("distance"))
    moved = texts.join(sizes, "mon").groupBy("mon", "input").agg((F.sum(gap) / 2).alias("distance"))
    return largest.unionByName(moved)
