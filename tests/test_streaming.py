"""Streaming jobs survive stops and restarts without loss or duplicates."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.sources import tables, versioned
from tarmac.streaming import jobs


def _stage_records(spark, small_dir, folder, parts):
    """Copy the flight records, in their delivered order, into ``parts`` consecutive files."""
    records = tables.flight_records(spark, small_dir).withColumn("pos_in_file", F.monotonically_increasing_id())
    positions = [r.pos_in_file for r in records.select("pos_in_file").orderBy("pos_in_file").collect()]
    cuts = [positions[len(positions) * k // parts] for k in range(1, parts)]
    bounds = [None, *cuts, None]
    target = os.path.join(folder, "flight_records.parquet")
    for k in range(parts):
        lo, hi = bounds[k], bounds[k + 1]
        part = records
        if lo is not None:
            part = part.where(F.col("pos_in_file") >= lo)
        if hi is not None:
            part = part.where(F.col("pos_in_file") < hi)
        part.drop("pos_in_file").coalesce(1).write.mode("append").parquet(target)
    return target


def test_ingest_resumes_without_duplicates(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    _stage_records(spark, small_dir, data, 2)
    out = os.path.join(scratch_dir, "out")
    jobs.ingest_flights(spark, data, out, max_files_per_trigger=1)
    # Repeats arrive much later, in a new file; then the job is restarted twice.
    tables.flight_records(spark, small_dir).limit(50).coalesce(1).write.mode("append").parquet(
        os.path.join(data, "flight_records.parquet")
    )
    jobs.ingest_flights(spark, data, out, max_files_per_trigger=1)
    result = jobs.ingest_flights(spark, data, out)
    want = cleaning.clean_rows(tables.flight_records(spark, small_dir))
    assert result.count() == result.select("record_id").distinct().count() == want.count()
    assert sorted(result.collect()) == sorted(want.collect())


def test_daily_rate_stream_equals_batch_aggregate(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    _stage_records(spark, small_dir, data, 3)
    out = os.path.join(scratch_dir, "out")
    result = jobs.daily_delay_rate(spark, data, out, max_files_per_trigger=1)
    again = jobs.daily_delay_rate(spark, data, out)
    clean = cleaning.clean_rows(tables.flight_records(spark, small_dir)).join(
        tables.flight_records(spark, small_dir).select("record_id", "recorded_at").distinct(), "record_id"
    )
    want = clean.groupBy("carrier", jobs.utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("label") == 1).alias("late_flights")
    )
    got = result.select("carrier", "day", "flights", "late_flights")
    assert sorted(got.collect()) == sorted(want.collect()) == sorted(again.select(*got.columns).collect())


def test_a_batch_writes_only_the_groups_it_changes(spark, small_dir, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    target = os.path.join(data, "flight_records.parquet")
    records = tables.flight_records(spark, small_dir)
    records.write.parquet(target)
    before = {(r.carrier, r.day): r.flights for r in jobs.daily_delay_rate(spark, data, out).collect()}
    last = max(versioned.complete_versions(spark, out + "/daily"))
    one = records.where(cleaning.is_clean()).orderBy(F.desc("recorded_at")).limit(1)
    one.withColumn("record_id", F.lit(-1).cast("long")).write.mode("append").parquet(target)  # made up: one more flight
    after = {(r.carrier, r.day): r.flights for r in jobs.daily_delay_rate(spark, data, out).collect()}
    written = versioned.read_versions(spark, out + "/daily").where(F.col("version") > last).collect()
    assert [(r.carrier, r.day) for r in written] == [k for k in after if after[k] != before.get(k)] and len(written) == 1


def test_a_batch_of_reports_writes_only_its_winners(spark, small_dir, scratch_dir):
    data, out = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "out")
    tables.flight_records(spark, small_dir).write.parquet(os.path.join(data, "flight_records.parquet"))
    reports, target = tables.delay_updates(spark, small_dir), os.path.join(data, "delay_updates.parquet")
    reports.write.parquet(target)
    jobs.merge_delay_updates(spark, data, out)
    last = max(versioned.complete_versions(spark, out + "/winners"))
    known = reports.join(tables.flight_records(spark, small_dir), "record_id", "left_semi").orderBy("update_id").limit(1)
    # Made up: a later report for one record.
    known.withColumn("update_id", F.lit(1 << 40)).withColumn("reported_at", F.expr("timestamp'2100-01-01'")).withColumn(
        "delay", F.lit(77).cast(reports.schema["delay"].dataType)
    ).write.mode("append").parquet(target)
    merged = jobs.merge_delay_updates(spark, data, out)
    written = versioned.read_versions(spark, out + "/winners").where(F.col("version") > last).collect()
    assert [r.update_id for r in written] == [1 << 40]
    assert [r.delay for r in merged.where(F.col("record_id") == written[0].record_id).collect()] == [77]


def test_merge_stream_matches_batch_merge_after_restart(spark, small_dir, scratch_dir):
    from tarmac.plans import updates

    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    tables.flight_records(spark, small_dir).write.parquet(os.path.join(data, "flight_records.parquet"))
    reports = tables.delay_updates(spark, small_dir)
    # Reports arrive in three files, the newest first, so older reports come late.
    target = os.path.join(data, "delay_updates.parquet")
    for lo, hi in [(2 / 3, 1.01), (1 / 3, 2 / 3), (0.0, 1 / 3)]:
        ranked = reports.withColumn("q", F.percent_rank().over(Window.orderBy("update_id")))
        ranked.where((F.col("q") >= lo) & (F.col("q") < hi)).drop("q").coalesce(1).write.mode("append").parquet(target)
    out = os.path.join(scratch_dir, "out")
    streamed = jobs.merge_delay_updates(spark, data, out, max_files_per_trigger=1)
    again = jobs.merge_delay_updates(spark, data, out)
    batch = updates.merge_delay_updates(spark, small_dir)
    assert sorted(streamed.collect()) == sorted(batch.collect()) == sorted(again.collect())


def test_feed_stream_writes_each_line_once_across_restarts(spark, small_dir, scratch_dir):
    from tarmac.plans import ingest

    data = os.path.join(scratch_dir, "data")
    target = os.path.join(data, "flight_feed.parquet")
    lines = tables.flight_feed(spark, small_dir)
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    # The earlier half of the lines is delivered first, the rest in a later file.
    lines.where(F.col("line_id") < middle).coalesce(1).write.parquet(target)
    out = os.path.join(scratch_dir, "out")
    jobs.ingest_feed(spark, data, out)
    lines.where(F.col("line_id") >= middle).coalesce(1).write.mode("append").parquet(target)
    jobs.ingest_feed(spark, data, out)
    streamed = jobs.ingest_feed(spark, data, out)
    batch = ingest.flight_csv_ingest(spark, small_dir)
    assert sorted(streamed.collect()) == sorted(batch.collect())
