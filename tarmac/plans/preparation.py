"""Data preparation jobs: profile, clean, encode, assemble and split flight records.

These jobs turn raw ``flight_records`` into the two training sets the models
use -- an eight-slot classification set for "will the departure be 15 or more
minutes late?" and a one-hot regression set for "how long is the flight?" --
and expose every intermediate step as its own result.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.functions.columns import late_label, miles_to_km
from tarmac.operators import cleaning, encoding, splitting
from tarmac.sources import tables, versioned
from tarmac.sources.models import load_model, save_model

log = logging.getLogger(__name__)

# SQL prefix stating the clean rows: one row per record, complete,
# departure inside the day, with whole kilometres and the late label.
CLEAN_ROWS_SQL = """
WITH once AS (SELECT DISTINCT * FROM flight_records),
clean AS (
  SELECT record_id, mon, dom, dow, carrier, org, depart, duration, delay,
         CAST(round(CAST(mile AS DECIMAL(20,0)) * CAST('1.60934' AS DECIMAL(20,5)), 0) AS DOUBLE) AS km,
         CAST(CASE WHEN delay >= 15 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM once
  WHERE delay IS NOT NULL AND mon IS NOT NULL AND dom IS NOT NULL AND dow IS NOT NULL
    AND carrier IS NOT NULL AND org IS NOT NULL AND mile IS NOT NULL AND depart IS NOT NULL
    AND duration IS NOT NULL AND NOT isnan(depart) AND depart >= 0 AND depart <= 24)
"""

CLEAN_FLIGHTS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

THRESHOLD_LABEL_SQL = """
SELECT DISTINCT record_id, delay,
       CAST(CASE WHEN delay >= 15 THEN 1 WHEN delay < 15 THEN 0 END AS INTEGER) AS label
FROM flight_records
"""

CONVERT_UNITS_SQL = """
SELECT DISTINCT record_id,
       CAST(round(CAST(mile AS DECIMAL(20,0)) * CAST('1.60934' AS DECIMAL(20,5)), 0) AS DOUBLE) AS km
FROM flight_records
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM flight_records
WHERE record_id IS NOT NULL AND mon IS NOT NULL AND dom IS NOT NULL AND dow IS NOT NULL
  AND carrier IS NOT NULL AND flight IS NOT NULL AND org IS NOT NULL AND mile IS NOT NULL
  AND depart IS NOT NULL AND duration IS NOT NULL AND delay IS NOT NULL
  AND recorded_at IS NOT NULL AND NOT isnan(depart)
"""

NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM flight_records)
SELECT 'record_id' AS column_name, count_if(record_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, (SELECT n FROM t) AS total_rows FROM flight_records
UNION ALL SELECT 'mon', count_if(mon IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'dom', count_if(dom IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'dow', count_if(dow IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'carrier', count_if(carrier IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'flight', count_if(flight IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'org', count_if(org IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'mile', count_if(mile IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'depart', count_if(depart IS NULL), count_if(isnan(depart)), (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'duration', count_if(duration IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'delay', count_if(delay IS NULL), 0, (SELECT n FROM t) FROM flight_records
UNION ALL SELECT 'recorded_at', count_if(recorded_at IS NULL), 0, (SELECT n FROM t) FROM flight_records
"""

FLIGHT_DATA_AUDIT_SQL = """
WITH once AS (SELECT DISTINCT * FROM flight_records),
st AS (
  SELECT record_id,
         CASE WHEN delay IS NULL THEN 'missing_delay'
              WHEN mon IS NULL OR dom IS NULL OR dow IS NULL OR carrier IS NULL OR org IS NULL
                   OR mile IS NULL OR depart IS NULL OR duration IS NULL OR isnan(depart) THEN 'incomplete'
              WHEN depart < 0 OR depart > 24 THEN 'out_of_range'
              ELSE 'clean' END AS status
  FROM once)
SELECT (SELECT count(*) FROM flight_records) AS raw_rows,
       count(*) AS distinct_records,
       (SELECT count(*) FROM flight_records WHERE delay IS NULL) AS missing_delay,
       count_if(status = 'incomplete') AS incomplete_records,
       count_if(status = 'out_of_range') AS out_of_range_records,
       count_if(status = 'clean') AS clean_rows
FROM st
"""

# Category index per value: falling count, ties by ascending value.
CATEGORY_INDEX_SQL = CLEAN_ROWS_SQL + """,
cv AS (SELECT 'carrier' AS column_name, carrier AS value FROM clean
       UNION ALL SELECT 'org', org FROM clean),
counts AS (SELECT column_name, value, count(*) AS row_count FROM cv GROUP BY 1, 2),
dict AS (SELECT column_name, value, row_count,
                CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS DOUBLE) AS idx,
                count(*) OVER (PARTITION BY column_name) AS levels
         FROM counts)
"""

INDEX_CATEGORIES_SQL = CATEGORY_INDEX_SQL + """
SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx
FROM clean c
JOIN dict a ON a.column_name = 'carrier' AND a.value = c.carrier
JOIN dict b ON b.column_name = 'org' AND b.value = c.org
"""

ENCODING_LOOKUP_SQL = CATEGORY_INDEX_SQL + """
SELECT column_name, value, row_count, idx,
       list_transform(range(CAST(levels - 1 AS BIGINT)), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS indicator
FROM dict
"""

TOP_K_CATEGORIES_SQL = CATEGORY_INDEX_SQL + """
SELECT column_name, value, idx, row_count FROM dict WHERE idx < 5
"""

BUCKETIZE_DEPARTURE_SQL = CLEAN_ROWS_SQL + """
SELECT record_id, depart, CAST(least(floor(depart / 3), 7) AS DOUBLE) AS depart_bucket FROM clean
"""

SPLIT_ROWS_SQL = CLEAN_ROWS_SQL + """
SELECT record_id,
       CASE WHEN CAST(concat('0x', substr(md5(concat('43:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split
FROM clean
"""

SPLIT_RATIO_SQL = CLEAN_ROWS_SQL + """,
s AS (
  SELECT CASE WHEN CAST(concat('0x', substr(md5(concat('43:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000
              THEN 'train' ELSE 'test' END AS split
  FROM clean)
SELECT count_if(split = 'train') AS train_rows, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN count_if(split = 'train') / count(*) END AS ratio
FROM s
"""

ASSEMBLE_INDEXED_SQL = INDEX_CATEGORIES_SQL.replace(
    "SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx",
    "SELECT c.record_id, c.label, [c.mon::DOUBLE, c.dom::DOUBLE, c.dow::DOUBLE, a.idx, b.idx, c.km, c.depart, c.duration::DOUBLE] AS features",
)

PREPARE_CLASSIFICATION_SET_SQL = INDEX_CATEGORIES_SQL.replace(
    "SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx",
    "SELECT c.record_id, c.label, [c.mon::DOUBLE, c.dom::DOUBLE, c.dow::DOUBLE, a.idx, b.idx, c.km, c.depart, c.duration::DOUBLE] AS features,"
    " CASE WHEN CAST(concat('0x', substr(md5(concat('43:', CAST(c.record_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000"
    " THEN 'train' ELSE 'test' END AS split",
)

PREVIEW_ROWS_SQL = INDEX_CATEGORIES_SQL.replace(
    "SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx",
    "SELECT c.record_id, [c.mon::DOUBLE, c.dom::DOUBLE, c.dow::DOUBLE, a.idx, b.idx, c.km, c.depart, c.duration::DOUBLE] AS features, c.label",
) + " ORDER BY c.record_id LIMIT 5"

_ONE_HOT_SELECT = (
    "list_transform(range(CAST(a.levels - 1 AS BIGINT)), lambda i: CASE WHEN i = a.idx THEN 1.0 ELSE 0.0 END::DOUBLE)"
)

ONE_HOT_ENCODE_SQL = INDEX_CATEGORIES_SQL.replace(
    "SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx",
    "SELECT c.record_id,"
    " list_transform(range(7), lambda i: CASE WHEN i = least(floor(c.depart / 3), 7) THEN 1.0 ELSE 0.0 END::DOUBLE) AS depart_dummy,"
    f" {_ONE_HOT_SELECT} AS carrier_dummy,"
    f" {_ONE_HOT_SELECT.replace('a.', 'b.')} AS org_dummy",
)

_REGRESSION_FEATURES_SQL = (
    "[c.mon::DOUBLE, c.dom::DOUBLE, c.dow::DOUBLE] || "
    f"{_ONE_HOT_SELECT} || {_ONE_HOT_SELECT.replace('a.', 'b.')} || [c.km, c.depart]"
)

ASSEMBLE_ONE_HOT_SQL = INDEX_CATEGORIES_SQL.replace(
    "SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx",
    f"SELECT c.record_id, c.duration::DOUBLE AS target, {_REGRESSION_FEATURES_SQL} AS features",
)

PREPARE_REGRESSION_SET_SQL = INDEX_CATEGORIES_SQL.replace(
    "SELECT c.record_id, a.idx AS carrier_idx, b.idx AS org_idx",
    f"SELECT c.record_id, c.duration::DOUBLE AS target, {_REGRESSION_FEATURES_SQL} AS features,"
    " CASE WHEN CAST(concat('0x', substr(md5(concat('43:', CAST(c.record_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 8000"
    " THEN 'train' ELSE 'test' END AS split",
)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of ``data_dir``'s flight records (lazy, not written)."""
    return cleaning.clean_rows(_records(spark, data_dir))


# ---------------------------------------------------------------- profiling


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of every raw column, in one pass over all rows."""
    return cleaning.null_profile(_records(spark, data_dir))


def flight_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct records, missing delays and the records left after cleaning."""
    return cleaning.audit(_records(spark, data_dir))


# ---------------------------------------------------------------- row-level steps


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with its delay and the late label (NULL when the delay is unknown)."""
    once = cleaning.one_per_record(_records(spark, data_dir).select("record_id", "delay"))
    return once.select("record_id", "delay", late_label("delay").alias("label"))


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with its distance in whole kilometres."""
    once = cleaning.one_per_record(_records(spark, data_dir).select("record_id", "mile"))
    return once.select("record_id", miles_to_km("mile").alias("km"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with no missing value in any column (NaN counts as missing); copies kept."""
    return cleaning.drop_incomplete(_records(spark, data_dir))


@dataclass
class CleaningRun:
    """The outcome of :func:`run_cleaning`: written tables and counts."""

    clean: DataFrame
    quarantine: DataFrame
    counts: dict
    path: str


def run_cleaning(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> CleaningRun:
    """Classify every record once and write it, partitioned by cleaning status.

    One write produces both the cleaned table (``status=clean``) and the
    quarantine of dropped records with their reason; readers prune to the
    partition they need.  Row counts before and after are logged and returned.
    """
    path = output_dir or workspace.run_folder(spark, "clean_flights")
    records = _records(spark, data_dir)
    classified = cleaning.classify_records(records)
    (
        classified.select(*cleaning.CLEAN_COLUMNS, "flight", "mile", "recorded_at", "status")
        .write.partitionBy("status")
        .parquet(path)
    )
    written = spark.read.parquet(path)
    clean_df = written.where(F.col("status") == cleaning.CLEAN).select(*cleaning.CLEAN_COLUMNS)
    quarantine = written.where(F.col("status") != cleaning.CLEAN).select(
        "record_id", F.col("status").alias("reason"), "mon", "dom", "dow", "carrier", "flight", "org",
        "mile", "depart", "duration", "delay", "recorded_at",
    )
    by_status = {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {
        "rows_before": records.count(),
        "records_before": sum(by_status.values()),
        "rows_after": by_status.get(cleaning.CLEAN, 0),
        "quarantined": {k: v for k, v in by_status.items() if k != cleaning.CLEAN},
    }
    log.info("clean_flights %s: %s", path, counts)
    return CleaningRun(clean_df, quarantine, counts, path)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and quarantine, and return the clean rows."""
    return run_cleaning(spark, data_dir).clean


# ---------------------------------------------------------------- encoding


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with carrier and origin numbered by falling frequency."""
    rows = clean(spark, data_dir)
    indexer = encoding.fit_category_index(rows)
    return indexer.transform(rows).select("record_id", "carrier_idx", "org_idx")


def bucketize_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's departure hour in one of eight three-hour bins."""
    rows = clean(spark, data_dir)
    return encoding.departure_bucketizer().transform(rows).select("record_id", "depart", "depart_bucket")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure bin, carrier and origin as indicator arrays, last level dropped."""
    rows = clean(spark, data_dir)
    indexed = encoding.departure_bucketizer().transform(encoding.fit_category_index(rows).transform(rows))
    one_hot = encoding.fit_one_hot(
        indexed,
        ["depart_bucket", "carrier_idx", "org_idx"],
        ["depart_vec", "carrier_vec", "org_vec"],
    )
    return one_hot.transform(indexed).select(
        "record_id",
        encoding.as_array("depart_vec").alias("depart_dummy"),
        encoding.as_array("carrier_vec").alias("carrier_dummy"),
        encoding.as_array("org_vec").alias("org_dummy"),
    )


def assemble_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight classification inputs as one array of doubles per clean row."""
    rows = clean(spark, data_dir)
    indexed = encoding.fit_category_index(rows).transform(rows)
    return indexed.select("record_id", "label", encoding.classification_features())


def assemble_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression inputs, carrier and origin as indicator blocks, per clean row."""
    rows = clean(spark, data_dir)
    encoders = encoding.fit_regression_encoders(rows)
    assembled = encoding.regression_assembler("vec").transform(encoders.transform(rows))
    return assembled.select(
        "record_id", F.col("duration").cast("double").alias("target"), encoding.as_array("vec").alias("features")
    )


def encoding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct carrier and origin with its row count, index and indicator vector."""
    return encoding.encoding_lookup(clean(spark, data_dir))


def top_k_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent carriers and origins with their indexes."""
    return encoding.top_categories(clean(spark, data_dir), k)


# ---------------------------------------------------------------- splits


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's side of the keyed 80/20 split."""
    return splitting.with_split(clean(spark, data_dir).select("record_id")).select("record_id", "split")


def split_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean rows on the training side of the keyed split."""
    return splitting.split_ratio(split_rows(spark, data_dir))


def split_rows_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the clean rows, for data without a stable key."""
    return splitting.random_split(clean(spark, data_dir).select("record_id")).select("record_id", "split")


# ---------------------------------------------------------------- training sets


@dataclass
class PreparedSet:
    """A written training set and the encoders fitted to build it.

    ``table`` has ``record_id``, the target (``label`` or ``target``),
    ``features`` as an ML vector and ``split``; ``encoders`` turns clean rows
    into the same features again.  Vectors are stored as written by the
    assembler, so a one-hot row keeps only its few non-zero slots on disk.
    """

    table: DataFrame
    encoders: PipelineModel
    path: str

    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")

    @property
    def indexer(self) -> StringIndexerModel:
        return self.encoders.stages[0]


def build_classification_set(clean_rows: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Eight-slot features and the keyed split, with the category dictionaries.

    The dictionaries are fitted on all clean rows, before the split.
    """
    indexer = encoding.fit_category_index(clean_rows)
    indexed = indexer.transform(clean_rows)
    table = splitting.with_split(indexed).select(
        "record_id", "label", array_to_vector(encoding.classification_features()).alias("features"), "split"
    )
    return table, PipelineModel(stages=[indexer])


def build_regression_set(clean_rows: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """One-hot features, the duration target and the keyed split, with the encoders."""
    encoders = encoding.fit_regression_encoders(clean_rows)
    assembled = encoding.regression_assembler("vec").transform(encoders.transform(clean_rows))
    table = splitting.with_split(assembled).select(
        "record_id",
        F.col("duration").cast("double").alias("target"),
        F.col("vec").alias("features"),
        "split",
    )
    return table, encoders


def _write_set(table: DataFrame, encoders: PipelineModel, path: str) -> None:
    table.write.parquet(path + "/rows")
    save_model(encoders, path + "/encoders")


def _read_set(spark: SparkSession, path: str) -> PreparedSet:
    return PreparedSet(spark.read.parquet(path + "/rows"), load_model(path + "/encoders"), path)


def write_prepared(spark: SparkSession, job: str, table: DataFrame, encoders: PipelineModel, output_dir: str | None) -> PreparedSet:
    """Write a prepared set (rows and encoders) to ``output_dir`` or a fresh run folder."""
    path = output_dir or workspace.run_folder(spark, job)
    _write_set(table, encoders, path)
    return PreparedSet(spark.read.parquet(path + "/rows"), encoders, path)


# Part of the key of published training sets; change it when the preparation changes.
PREPARATION_VERSION = "keyed-split-43-1"


def _published(spark: SparkSession, data_dir: str, kind: str, build) -> PreparedSet:
    """The training set of ``kind`` for the current version of ``data_dir``'s records.

    The set is built and written once per input version and then shared by every
    model job, so the scan, deduplication, dictionary fit and feature assembly are
    not repeated per job; a changed input file gives a new key and a new set.
    """
    key = workspace.input_tag(
        workspace.data_fingerprint(spark, tables.table_path(data_dir, "flight_records")),
        kind,
        PREPARATION_VERSION,
        workspace.code_version(),
    )
    folder = workspace.job_folder(spark, "prepared", kind, key)
    done = versioned.latest_folder(spark, folder)
    if done is None:
        table, encoders = build(clean(spark, data_dir))
        done = versioned.publish_folder(spark, folder, 1, lambda target: _write_set(table, encoders, target))
    return _read_set(spark, done)


def prepare_classification(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> PreparedSet:
    """The written classification set; it feeds every classifier fit.

    With ``output_dir`` the set is written there; otherwise the set published for
    this input version is used, building it first if needed.
    """
    if output_dir:
        table, encoders = build_classification_set(clean(spark, data_dir))
        return write_prepared(spark, "prepare_classification_set", table, encoders, output_dir)
    return _published(spark, data_dir, "classification", build_classification_set)


def prepare_regression(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> PreparedSet:
    """The written regression set; it feeds every regressor fit (see :func:`prepare_classification`)."""
    if output_dir:
        table, encoders = build_regression_set(clean(spark, data_dir))
        return write_prepared(spark, "prepare_regression_set", table, encoders, output_dir)
    return _published(spark, data_dir, "regression", build_regression_set)


def prepare_classification_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classification set with its split and dictionaries; return its rows."""
    table = prepare_classification(spark, data_dir).table
    return table.select("record_id", "label", encoding.as_array("features").alias("features"), "split")


def prepare_regression_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regression set with its split and encoders; return its rows."""
    table = prepare_regression(spark, data_dir).table
    return table.select("record_id", "target", encoding.as_array("features").alias("features"), "split")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` prepared classification rows with the smallest record numbers.

    A top-n on the key: each partition keeps its own ``n`` smallest before one
    small final merge.
    """
    table, _ = build_classification_set(clean(spark, data_dir))
    return table.orderBy("record_id").limit(n).select(
        "record_id", encoding.as_array("features").alias("features"), "label"
    )
