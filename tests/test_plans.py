"""Physical plans keep filters and column pruning at the Parquet scan."""

from __future__ import annotations

import contextlib
import io

from tarmac.plans import preparation


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_clean_rows_push_filters_and_prune_columns(spark, small_dir):
    plan = _plan(preparation.clean(spark, small_dir))
    assert "PushedFilters: [IsNotNull(delay)" in plan
    assert "LessThanOrEqual(depart,24.0)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "recorded_at" not in read and "flight:" not in read


def test_label_job_reads_two_columns(spark, small_dir):
    plan = _plan(preparation.threshold_label(spark, small_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read.strip() == "ReadSchema: struct<record_id:bigint,delay:int>"
