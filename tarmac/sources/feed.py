"""The comma-separated flight feed: delivered files, one row per text line.

Lines are classified and parsed with Spark SQL string functions -- no type
inference and no Python per row.  A line is *ignored* (empty, a ``#`` comment,
or a header, in any case), *parsed* (exactly ten fields that all pass their
type rule) or *quarantined* with a reason.  The parse is a narrow projection,
so it streams through executors with no shuffle at all.

:func:`read_files` gives the lines of delivered files, for callers that receive
the files themselves rather than a table of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of a feed file, in field order (also the header line's text).
FEED_COLUMNS = ("mon", "dom", "dow", "carrier", "flight", "org", "mile", "depart", "duration", "delay")
HEADER = ",".join(FEED_COLUMNS)

# Whole-number and decimal-number field patterns.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

FEED_TYPES = {
    "mon": "int",
    "dom": "int",
    "dow": "int",
    "carrier": "string",
    "flight": "int",
    "org": "string",
    "mile": "int",
    "depart": "double",
    "duration": "int",
    "delay": "int",
}

PARSED = "parsed"
IGNORED = "ignored"
QUARANTINED = "quarantined"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify and parse feed lines.

    Adds ``outcome`` (parsed, ignored, quarantined), ``reason`` (why a line was
    ignored or quarantined) and the ten typed columns (NULL unless parsed).
    The work is staged -- clean text, split fields, typed values with validity
    flags, reason -- so each field is split and checked once per line.
    """
    keep = lines.columns
    text = lines.withColumn("__text", F.regexp_replace(F.col(line), r"\r\z", ""))
    split = text.withColumn("__fields", F.split(F.col("__text"), ",", -1))
    raw = []
    for i, name in enumerate(FEED_COLUMNS):
        value = F.get(F.col("__fields"), i)
        raw.append(F.when((value == "") | (value == "NA"), F.lit(None).cast("string")).otherwise(value).alias(f"__raw_{name}"))
    fields = split.select(*keep, "__text", F.size("__fields").alias("__count"), *raw)
    typed_cols, ok_cols = [], []
    for name in FEED_COLUMNS:
        r = F.col(f"__raw_{name}")
        kind = FEED_TYPES[name]
        if kind == "string":
            typed_cols.append(r.alias(f"__val_{name}"))
            ok_cols.append(F.lit(True).alias(f"__ok_{name}"))
        else:
            pattern = INTEGER_PATTERN if kind == "int" else DECIMAL_PATTERN
            value = r.try_cast(kind)
            typed_cols.append(value.alias(f"__val_{name}"))
            ok_cols.append((r.isNull() | (r.rlike(pattern) & value.isNotNull())).alias(f"__ok_{name}"))
    checked = fields.select(*keep, "__text", "__count", *typed_cols, *ok_cols)
    bad = None
    for name in FEED_COLUMNS:
        cond = ~F.col(f"__ok_{name}")
        bad = F.when(cond, F.lit(f"bad_{name}")) if bad is None else bad.when(cond, F.lit(f"bad_{name}"))
    t = F.col("__text")
    reason = (
        F.when(t == "", F.lit("empty"))
        .when(t.startswith("#"), F.lit("comment"))
        .when(F.lower(t) == HEADER, F.lit("header"))
        .when(F.col("__count") != len(FEED_COLUMNS), F.lit("field_count"))
        .otherwise(bad.otherwise(F.lit(None).cast("string")))
    )
    reasoned = checked.withColumn("reason", reason)
    outcome = (
        F.when(F.col("reason").isin("empty", "comment", "header"), F.lit(IGNORED))
        .when(F.col("reason").isNotNull(), F.lit(QUARANTINED))
        .otherwise(F.lit(PARSED))
    )
    judged = reasoned.withColumn("outcome", outcome)
    parsed = F.col("outcome") == PARSED
    return judged.select(
        *keep,
        "outcome",
        "reason",
        *[F.when(parsed, F.col(f"__val_{n}")).alias(n) for n in FEED_COLUMNS],
    )


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of delivered feed files as ``file_name, line``, for :func:`parse_lines`.

    No line is dropped, so malformed ones can be counted and quarantined.  In a folder
    partitioned by ``file_name`` the name is that of the partition.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    name = F.col("file_name" if "file_name" in lines.columns else "_metadata.file_name")
    return lines.select(name.cast("string").alias("file_name"), F.col("value").alias("line"))
