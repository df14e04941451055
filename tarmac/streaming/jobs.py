"""The four streaming jobs.

* :func:`ingest_flights` -- clean arriving records into the cleaned table, once per record.
* :func:`ingest_feed` -- parse arriving comma-separated feed lines into typed rows and a quarantine.
* :func:`score_flights` -- predict expected duration of arriving records with a saved model.
* :func:`merge_delay_updates` -- upsert arriving delay reports into the winners table.
* :func:`daily_delay_rate` -- keep per-carrier, per-UTC-day late-departure counts.

Exactly-once output comes from Spark itself where possible: the file sink
records committed batches in its own log, so a restarted query neither loses
nor repeats rows.  Upserts go through ``foreachBatch`` into versioned tables:
a batch writes only the rows it changes, and readers take the latest of each key.
A version is a function of its batch, so replaying one after a failure rewrites nothing.

Each job runs until the input present at start has been processed
(``availableNow``) and returns; run it again -- on a schedule or after new
files land -- and it resumes from its checkpoint.  For very large key spaces
use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import late_label
from tarmac.models.scoring import score_durations
from tarmac.operators import cleaning, merge
from tarmac.sources import feed, tables, versioned
from tarmac.streaming.sources import stream_table

# A record may arrive this long after records with later timestamps and still count.
LATENESS = "32 days"


@dataclass
class StreamOutput:
    """Where a streaming job keeps its table(s) and checkpoint(s)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def _run_available(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, out: StreamOutput, name: str):
    return (
        df.writeStream.format("parquet")
        .option("path", out.path(name))
        .option("checkpointLocation", out.checkpoint(name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- ingest


def ingest_flights(spark: SparkSession, data_dir: str, output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each clean record once to ``output_dir/clean``; quarantine the others once.

    Deduplication keeps one row per ``record_id`` in the state store, however
    late a repeat arrives.  Returns the cleaned table.
    """
    out = StreamOutput(output_dir)
    records = stream_table(spark, data_dir, "flight_records", max_files_per_trigger)
    status = cleaning.record_status()
    good = cleaning.derive_model_columns(records.where(cleaning.is_clean()).dropDuplicates(["record_id"]))
    bad = records.withColumn("reason", status).where(F.col("reason") != cleaning.CLEAN).dropDuplicates(["record_id"])
    _run_available(
        [
            _file_sink(good.select(*cleaning.CLEAN_COLUMNS), out, "clean"),
            _file_sink(bad, out, "quarantine"),
        ]
    )
    return spark.read.parquet(out.path("clean"))


def ingest_feed(spark: SparkSession, data_dir: str, output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving feed lines into ``output_dir/lines``, partitioned by outcome.

    Parsing is stateless, so each line is written exactly once by the file
    sink, however often the job is stopped and restarted.  Returns the parsed
    rows (``file_name, line_no`` and the ten typed columns).
    """
    out = StreamOutput(output_dir)
    lines = stream_table(spark, data_dir, "flight_feed", max_files_per_trigger)
    parsed = feed.parse_lines(lines).select("file_name", "line_no", *feed.FEED_COLUMNS, "reason", "line", "outcome")
    query = (
        parsed.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", out.path("lines"))
        .option("checkpointLocation", out.checkpoint("lines"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_available([query])
    written = spark.read.parquet(out.path("lines"))
    return written.where(F.col("outcome") == feed.PARSED).select("file_name", "line_no", *feed.FEED_COLUMNS)


# ---------------------------------------------------------------- scoring


def score_flights(
    spark: SparkSession, data_dir: str, pipeline: PipelineModel, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append one duration prediction per arriving record (repeats skipped) to ``output_dir/scores``."""
    out = StreamOutput(output_dir)
    records = stream_table(spark, data_dir, "flight_records", max_files_per_trigger).dropDuplicates(["record_id"])
    _run_available([_file_sink(score_durations(pipeline, records), out, "scores")])
    return spark.read.parquet(out.path("scores"))


# ---------------------------------------------------------------- delay reports


def merge_delay_updates(
    spark: SparkSession, data_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert each micro-batch of delay reports into the winners table.

    A report only wins over the one already applied when it is later
    (``reported_at``, then ``update_id``), so late-arriving older reports change
    nothing.  Reports for unknown records go to the quarantine.  Returns the
    merged ``record_id, delay, label, last_update_id`` table.
    """
    out = StreamOutput(output_dir)
    records = tables.flight_records(spark, data_dir).select("record_id", "delay")
    reports = stream_table(spark, data_dir, "delay_updates", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch = batch.persist()
        # The records are scanned once for those that the batch mentions, without a shuffle while the batch is small.
        mentioned = records.select("record_id").join(batch.select("record_id").distinct(), "record_id", "left_semi").distinct().persist()
        known, unknown = merge.known_and_unknown(batch, mentioned)
        versioned.write_version(unknown.withColumn("reason", F.lit("unknown_record")), out.path("quarantine"), version)
        versioned.write_version(merge.latest_reports(known.select(*merge.WINNER_COLUMNS)), out.path("winners"), version)
        mentioned.unpersist()
        batch.unpersist()

    query = (
        reports.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", out.checkpoint("winners"))
        .trigger(availableNow=True)
        .start()
    )
    _run_available([query])
    winners = versioned.read_versions(spark, out.path("winners"))
    if winners is None:
        winners = spark.createDataFrame([], "record_id bigint, reported_at timestamp, update_id bigint, delay int")
    latest = merge.latest_reports(winners.select(*merge.WINNER_COLUMNS))
    return merge.apply_reports(cleaning.one_per_record(records), latest)


# ---------------------------------------------------------------- daily rates


def utc_day(ts) -> "F.Column":
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_delay_rate(
    spark: SparkSession, data_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per carrier and UTC day of ``recorded_at``: flights, late flights and late share.

    Records are cleaned and counted once.  The watermark lets a record arrive up
    to 32 days behind the newest timestamp seen and still count; its state is
    then released.  Each micro-batch writes the groups it changed.
    """
    out = StreamOutput(output_dir)
    records = stream_table(spark, data_dir, "flight_records", max_files_per_trigger)
    clean = (
        records.where(cleaning.is_clean())
        .withWatermark("recorded_at", LATENESS)
        .dropDuplicates(["record_id", "recorded_at"])
        .withColumn("label", late_label("delay"))
    )
    counts = clean.groupBy("carrier", F.window("recorded_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("label") == 1).alias("late_flights")
    )
    changed = counts.select("carrier", utc_day(F.col("w.start")).alias("day"), "flights", "late_flights")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, out.path("daily"), batch_id + 1)

    query = (
        changed.writeStream.foreachBatch(upsert)
        .outputMode("update")
        .option("checkpointLocation", out.checkpoint("daily"))
        .trigger(availableNow=True)
        .start()
    )
    _run_available([query])
    daily = versioned.read_versions(spark, out.path("daily"))
    if daily is None:
        daily = spark.createDataFrame([], "carrier string, day date, flights bigint, late_flights bigint, version bigint")
    latest = daily.groupBy("carrier", "day").agg(F.max(F.struct("version", "flights", "late_flights")).alias("latest"))
    rate = F.col("late_flights") / F.col("flights").cast("double")
    return latest.select("carrier", "day", "latest.flights", "latest.late_flights").withColumn("late_rate", rate)
