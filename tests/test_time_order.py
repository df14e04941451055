"""Jobs in time order: histories, drift and backtests never see what came later."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators.drift import drift_by_month
from tarmac.operators.history import flight_day, known_before
from tarmac.operators.running import running_totals
from tarmac.plans import history


def test_running_totals_equal_sums_over_smaller_rows(spark):
    r = random.Random(1)
    rows = [(g, x, r.randint(0, 9)) for g in ("a", "b", None) for x in r.sample(range(500), 120)]
    got = running_totals(spark.createDataFrame(rows, "g string, x int, n long"), ["g"], "x", ["n"], ranges=7)
    want = {(g, x, n, sum(m for h, y, m in rows if h == g and y < x)) for g, x, n in rows}
    assert {tuple(row) for row in got.collect()} == want


def test_history_counts_other_rows_that_arrived_before_the_day(spark):
    r = random.Random(2)
    rows = [(i, r.choice(["EV", "DL", None]), r.choice([None, *range(100, 110)]), r.randint(98, 111), r.randint(-5, 90)) for i in range(300)]
    got = known_before(spark.createDataFrame(rows, "id int, carrier string, day int, arrived int, delay int"), ["carrier"], "day", "arrived", ["delay"])
    for i, carrier, day, _, _, n, total in got.collect():
        known = [o[4] for o in rows if carrier and day and o[1] == carrier and o[0] != i and o[3] < day]
        assert (n, total) == (len(known), sum(known))


def test_impossible_dates_are_no_day(spark):
    rows = spark.createDataFrame([(1, 1), (2, 30), (13, 1), (0, 4), (12, 31)], "mon int, dom int")
    assert [r[0] for r in rows.select(flight_day()).collect()] == [20454, None, None, None, 20818]


def test_drift_lies_between_0_and_1_and_ignores_the_scale(spark):
    rows = [(1, 1.0, "a"), (1, 2.0, "a"), (2, 3.0, "b"), (2, 4.0, "b"), (4, 1.0, "a"), (4, 4.0, None)]
    table = spark.createDataFrame(rows, "mon int, x double, c string").withColumn("cubed", F.pow("x", F.lit(3)))
    got = {(r["mon"], r["input"]): r["distance"] for r in drift_by_month(table, ["x", "cubed"], ["c"]).collect()}
    assert got == {(2, "x"): 1.0, (2, "cubed"): 1.0, (2, "c"): 1.0, (4, "x"): 0.25, (4, "cubed"): 0.25, (4, "c"): 0.5}
    assert drift_by_month(table.where("mon = 1"), ["x"], ["c"]).count() == 0


@pytest.fixture(scope="module")
def backtest(spark, small_dir):
    return {r["mon"]: r for r in history.rolling_month_backtest(spark, small_dir).collect()}


def test_backtest_trains_on_all_earlier_months(spark, small_dir, backtest):
    sizes = dict(history.preparation.clean(spark, small_dir).groupBy("mon").count().collect())
    assert sorted(backtest) == sorted(sizes)[1:]
    for mon, row in backtest.items():
        assert (row["train_rows"], row["test_rows"]) == (sum(n for m, n in sizes.items() if m < mon), sizes[mon])
        assert 0 < row["mean_probability"] < 1 and 0.4 < row["test_auc"] <= 1


def test_backtest_of_a_month_ignores_its_own_and_later_labels(spark, small_dir, scratch_dir, backtest):
    records = spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
    late = F.when(F.col("mon") >= 3, F.lit(99)).otherwise(F.col("delay"))
    records.withColumn("delay", F.when(F.col("delay").isNotNull(), late).cast("int")).write.parquet(scratch_dir + "/flight_records.parquet")
    changed = {r["mon"]: r for r in history.rolling_month_backtest(spark, scratch_dir).collect()}
    assert changed[3]["late_rate"] == 1.0 and changed[3]["test_auc"] is None
    for mon in (2, 3):
        assert changed[mon]["mean_probability"] == pytest.approx(backtest[mon]["mean_probability"], abs=1e-9)


def test_history_study_compares_both_variants_on_the_same_rows(spark, small_dir):
    rows = {r["variant"]: r for r in history.delay_history_study(spark, small_dir).collect()}
    assert set(rows) == {"default", "with_history"}
    assert rows["default"]["test_rows"] == rows["with_history"]["test_rows"] > 0
    assert all(0.55 < r["test_auc"] < 1 for r in rows.values())
