"""Parsing of delivered feed lines and files."""

from __future__ import annotations

import os

from tarmac.sources import feed

# Made-up feed lines for the test, covering each way a line can be ignored or rejected.
LINES = [
    ("f1.csv", 1, "mon,dom,dow,carrier,flight,org,mile,depart,duration,delay"),
    ("f1.csv", 2, "8,16,7,QZ,995,VDC,3249,9.32,443,10"),
    ("f1.csv", 3, "8,16,7,QZ,995,VDC,3249,9.32,443,10\r"),
    ("f1.csv", 4, ""),
    ("f1.csv", 5, "# note: révision prévue"),
    ("f1.csv", 6, "MON,DOM,DOW,CARRIER,FLIGHT,ORG,MILE,DEPART,DURATION,DELAY"),
    ("f1.csv", 7, "8,16,7,QZ,995,VDC,3249,9.32,443"),
    ("f1.csv", 8, "8,16,7,QZ,995,VDC,3249,9.32,443,10,extra"),
    ("f1.csv", 9, "8,16,7,,995, VDC ,NA,NA,443,NA"),
    ("f1.csv", 10, "8,16,7,QZ,99x,VDC,3249,9.32,443,10"),
    ("f1.csv", 11, "8,16,7,QZ,995,VDC,3249,late,443,10"),
    ("f1.csv", 12, "8,16,7,QZ,995,VDC,99999999999,9.32,443,10"),
]


def test_every_line_is_parsed_ignored_or_quarantined(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    out = {r.line_no: r for r in feed.parse_lines(df).collect()}
    assert [n for n, r in out.items() if r.outcome == feed.PARSED] == [2, 3, 9]
    assert [n for n, r in out.items() if r.outcome == feed.IGNORED] == [1, 4, 5, 6]
    reasons = {n: r.reason for n, r in out.items() if r.outcome == feed.QUARANTINED}
    assert reasons == {7: "field_count", 8: "field_count", 10: "bad_flight", 11: "bad_depart", 12: "bad_mile"}
    nine = out[9]
    assert (nine.carrier, nine.org, nine.mile, nine.depart, nine.delay) == (None, " VDC ", None, None, None)
    assert out[3].delay == 10 and out[2].depart == 9.32


def test_csv_files_lose_no_line(spark, scratch_dir):
    from tarmac.plans import ingest

    path = os.path.join(scratch_dir, "feed.csv")
    with open(path, "w") as fh:
        fh.write("mon,dom,dow,carrier,flight,org,mile,depart,duration,delay\n")
        fh.write("8,16,7,QZ,995,VDC,3249,9.32,443,NA\n")
        fh.write("# a comment line\n")
        fh.write("NA,1,2,,5,AAA,NA,1.5,60,3\n")
        fh.write("MON,DOM,DOW,CARRIER,FLIGHT,ORG,MILE,DEPART,DURATION,DELAY\n")
        fh.write("8,16,7,QZ,99x,VDC,3249,9.32,443,1\n")
    run = ingest.ingest_csv_files(spark, path)
    rows = sorted(run.parsed.collect(), key=lambda r: r.flight, reverse=True)
    assert len(rows) == 2 and {r.file_name for r in rows} == {"feed.csv"}
    assert rows[0].delay is None and rows[0].depart == 9.32
    assert rows[1].mon is None and rows[1].carrier is None and rows[1].mile is None
    assert run.counts == {"read": 6, "parsed": 2, "ignored": 3, "quarantined": 1}
    assert [(r.reason, r.line) for r in run.quarantine.collect()] == [("bad_flight", "8,16,7,QZ,99x,VDC,3249,9.32,443,1")]


def test_feed_ingest_accounts_for_every_line(spark, small_dir):
    from tarmac.plans import ingest
    from tarmac.sources import tables

    run = ingest.run_feed_ingest(spark, small_dir)
    c = run.counts
    assert c["parsed"] + c["ignored"] + c["quarantined"] == c["read"] == tables.flight_feed(spark, small_dir).count()
    assert run.parsed.count() == c["parsed"] and run.quarantine.count() == c["quarantined"]


def test_carriage_returns_inside_a_line_are_not_ignored(spark):
    """Made-up lines: one trailing carriage return is removed, any other makes its field malformed."""
    good = "1,2,3,EV,101,ORD,500,9.5,90,7"
    lines = spark.createDataFrame([(good + "\r",), (good + "\r\r",), (good.replace(",500,", ",500\r,"),)], "line string")
    outcomes = [r.outcome for r in feed.parse_lines(lines).collect()]
    assert outcomes == [feed.PARSED, feed.QUARANTINED, feed.QUARANTINED]
