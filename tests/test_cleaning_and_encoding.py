"""Cleaning, profiling and encoding on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import cleaning, encoding

COLS = "record_id long, mon int, dom int, dow int, carrier string, flight int, org string, mile int, depart double, duration int, delay int"


def _records(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_clean_rows_once_per_record_and_reasons(spark):
    rows = [
        (1, 1, 1, 1, "EV", 101, "AAA", 100, 9.5, 60, 20),
        (1, 1, 1, 1, "EV", 101, "AAA", 100, 9.5, 60, 20),  # a repeated delivery
        (2, 1, 1, 1, "EV", 101, "AAA", 100, 24.0, 60, None),
        (3, 1, 1, 1, None, 101, "AAA", 100, 9.5, 60, 3),
        (4, 1, 1, 1, "EV", 101, "AAA", 100, float("nan"), 60, 3),
        (5, 1, 1, 1, "EV", 101, "AAA", 100, 24.5, 60, 3),
        (6, 1, 1, 1, "ev ", None, "AAA", 0, 24.0, 60, -4),
    ]
    df = _records(spark, rows)
    clean = {r.record_id: r for r in cleaning.clean_rows(df).collect()}
    assert sorted(clean) == [1, 6]
    assert clean[1].km == 161.0 and clean[1].label == 1 and clean[6].label == 0 and clean[6].carrier == "ev "
    status = {r.record_id: r.status for r in cleaning.classify_records(df).collect()}
    assert status == {1: "clean", 2: "missing_delay", 3: "incomplete", 4: "incomplete", 5: "out_of_range", 6: "clean"}
    audit = cleaning.audit(df).first()
    assert (audit.raw_rows, audit.distinct_records, audit.missing_delay) == (7, 6, 1)
    assert (audit.incomplete_records, audit.out_of_range_records, audit.clean_rows) == (2, 1, 2)


def test_drop_incomplete_counts_nan_as_missing_but_not_empty_text(spark):
    rows = [(1, 1, 1, 1, "", 1, "A", 1, 1.0, 1, 1), (2, 1, 1, 1, "X", 1, "A", 1, float("nan"), 1, 1)]
    kept = [r.record_id for r in cleaning.drop_incomplete(_records(spark, rows)).collect()]
    assert kept == [1]


def test_null_profile_one_row_per_column(spark):
    rows = [(1, None, 1, 1, None, 1, "A", 1, float("nan"), 1, None), (2, 1, 1, 1, "X", 1, "A", 1, None, 1, 1)]
    prof = {r.column_name: (r.null_count, r.nan_count, r.total_rows) for r in cleaning.null_profile(_records(spark, rows)).collect()}
    assert prof["mon"] == (1, 0, 2) and prof["carrier"] == (1, 0, 2) and prof["depart"] == (1, 1, 2)
    assert len(prof) == 11


def test_index_falls_with_frequency_and_ties_break_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",)], "carrier string").withColumn("org", F.lit("X"))
    model = encoding.fit_category_index(df)
    assert encoding.category_labels(model)["carrier"] == ["c", "B", "a", "b"]
    lookup = {r.value: (r.idx, r.indicator) for r in encoding.encoding_lookup(df).where("column_name = 'carrier'").collect()}
    assert lookup["c"] == (0.0, [1.0, 0.0, 0.0]) and lookup["b"] == (3.0, [0.0, 0.0, 0.0])
