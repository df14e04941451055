"""Delay-report merge: winner rules, idempotence and order independence."""

from __future__ import annotations

import datetime as dt

from tarmac.operators import merge

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _reports(spark, rows):
    return spark.createDataFrame(rows, "update_id long, record_id long, reported_at timestamp, delay int, source string")


def test_latest_report_wins_ties_to_larger_id_and_null_withdraws(spark):
    records = spark.createDataFrame([(1, 5), (2, None), (3, 40), (4, 7)], "record_id long, delay int")
    reports = _reports(
        spark,
        [
            (10, 1, T0, 30, "ops"),
            (11, 1, T0 + dt.timedelta(hours=1), 2, "gate"),
            (12, 2, T0, 16, "crew"),
            (14, 2, T0, 18, "ops"),  # same time, larger id wins
            (15, 3, T0, None, "ops"),  # withdraws the delay
            (16, 99, T0, 1, "ops"),  # unknown record
        ],
    )
    known, unknown = merge.known_and_unknown(reports, records)
    assert [r.update_id for r in unknown.collect()] == [16]
    merged = {r.record_id: r for r in merge.apply_reports(records, merge.latest_reports(known)).collect()}
    assert (merged[1].delay, merged[1].label, merged[1].last_update_id) == (2, 0, 11)
    assert (merged[2].delay, merged[2].label, merged[2].last_update_id) == (18, 1, 14)
    assert (merged[3].delay, merged[3].label, merged[3].last_update_id) == (None, None, 15)
    assert (merged[4].delay, merged[4].label, merged[4].last_update_id) == (7, 0, None)


def test_applying_reports_twice_or_in_parts_changes_nothing(spark):
    rows = [(i, i % 3, T0 + dt.timedelta(minutes=(i * 7) % 5), i, "ops") for i in range(30)]
    reports = _reports(spark, rows)
    once = sorted(merge.latest_reports(reports).collect())
    twice = sorted(merge.latest_reports(reports.unionByName(reports)).collect())
    first, second = reports.where("update_id < 13"), reports.where("update_id >= 13")
    staged = merge.latest_reports(second.select(*merge.WINNER_COLUMNS).unionByName(merge.latest_reports(first)))
    assert once == twice == sorted(staged.collect())


def test_batch_merge_rerun_into_the_same_folder_changes_nothing(spark, small_dir, scratch_dir):
    from tarmac.plans import updates

    first = updates.run_merge(spark, small_dir, scratch_dir + "/merge")
    rows_a, quarantine_a = sorted(first.merged.collect()), sorted(first.quarantine.collect())
    second = updates.run_merge(spark, small_dir, scratch_dir + "/merge")
    assert sorted(second.merged.collect()) == rows_a
    assert sorted(second.quarantine.collect()) == quarantine_a
