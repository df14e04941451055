"""Running totals over ordered rows, without one task per group.

Rows are sorted into partitions by group and order.  A row's total is the sum over earlier rows of its
partition plus the group's sums in earlier partitions, so a group of any size spreads over the cluster.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import workspace


def running_totals(
    rows: DataFrame, by: Sequence[str], order: str, sums: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Add ``<name>_before`` for every column in ``sums``: its sum over the group's rows with a smaller ``order``.

    ``by`` and ``order`` together are unique.  A NULL in ``by`` is a group of its own.  Rows are checkpointed once, sorted into
    ``ranges`` partitions if given, which also fixes the partition each row is in.
    """
    by = list(by)
    workspace.ensure_checkpoint_dir(rows.sparkSession)
    in_order = rows.repartitionByRange(*([ranges] if ranges else []), *by, order)
    ranged = in_order.withColumn("rng", F.spark_partition_id()).checkpoint(eager=True)
    # One row per group and partition.
    earlier = Window.partitionBy(*by).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*by, "rng").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *[F.col(c).alias(f"_{c}") for c in [*by, "rng"]],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums],
    )
    inside = Window.partitionBy(*by, "rng").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_before") for c in sums]
    same = F.lit(True)
    for c in [*by, "rng"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = ranged.select("*", *totals).join(offsets, same)
    return joined.select(*rows.columns, *[(F.col(f"{c}_before") + F.col(f"_{c}")).alias(f"{c}_before") for c in sums])
