"""Drop lines that many documents share, keeping each in one document only.

Licence notes, navigation bars and signatures repeat over documents.  A line's key is the line without
white space at its ends and with A-Z in lower case.  Keys are hashed and range-partitioned
together with their documents, so that a line which a third of all documents hold
spreads over many ranges; sorted by document and position, each range streams the
first occurrence in each document.  These are counted per key with
partial sums.  What a document keeps is a bitmap of its lines: no text
moves until the bitmap is applied.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

#: Shorter lines always stay.
LEAST_LENGTH = 20
#: A line goes when at least so many documents hold it.
LEAST_DOCUMENTS = 3
_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROW = ("doc_id", "text_hash")


def line_key(line: Column) -> Column:
    """The line without white space at both ends, A-Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text``: id and hash tell rows apart even where ids repeat."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, pos, key_1, key_2`` for every line that is long enough; the key is hashed to 128 bits."""
    lines = docs.select(*_ROW, F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")).where(F.char_length("line") >= LEAST_LENGTH)
    lines = lines.select(*_ROW, "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= LEAST_LENGTH)
    return lines.select(*_ROW, "pos", F.xxhash64("key").alias("key_1"), F.xxhash64(F.lit(1), "key").alias("key_2"))


def kept_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_dropped, keep`` for every text of ``docs`` (see ``_identified``) that loses lines.

    Bit ``i % 64`` of ``keep[i // 64]`` is set where line ``i`` stays; words beyond the last dropped line are left out.
    Of a repeated line, all occurrences in the document with the largest ``doc_id`` stay.
    """
    lines = stored(_keyed_lines(docs), "keyed_lines")
    in_document = Window.partitionBy("key_1", "key_2", "doc_id").orderBy("pos")
    first = lines.select("key_1", "key_2", "doc_id", "pos").repartitionByRange("key_1", "key_2", "doc_id")
    first = first.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    shared = first.groupBy("key_1", "key_2").agg(F.count("*").alias("n"), F.max("doc_id").alias("holder")).where(F.col("n") >= LEAST_DOCUMENTS)
    shared = stored(shared.drop("n"), "shared_lines")

    dropped = lines.join(shared, ["key_1", "key_2"]).where("doc_id != holder")
    words = dropped.groupBy(*_ROW, F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    # A word without dropped lines between others has all bits set.
    found = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    maps = words.groupBy(*_ROW).agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.max("word").alias("last"), found.alias("found"))
    keep = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.bitwise_not(F.coalesce(F.element_at("found", w), F.lit(0).cast("long"))))
    return maps.select(*_ROW, "n_dropped", keep.alias("keep"))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs`` (``doc_id, text``), the text without dropped lines.

    A null or empty text is one empty line.  Rows that repeat a ``doc_id`` count as one
    document, as do all rows without an id, which comes before every other id.  Other columns are ignored.
    """
    rows = _identified(docs)
    keep = kept_lines(rows).withColumnsRenamed({"doc_id": "kept_id", "text_hash": "kept_hash"}).hint("shuffle_hash")
    joined = rows.join(keep, (F.col("doc_id") == F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left")
    bit = lambda i: F.coalesce(F.get("keep", (i / 64).cast("int")), F.lit(-1).cast("long"))
    lines = F.split("text", "\n", -1)
    stays = F.filter(lines, lambda _, i: F.call_function("getbit", bit(i), i % 64) == 1)
    return joined.select(
        F.when(F.col("doc_id") != -(2**63), F.col("doc_id")).alias("doc_id"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document of ``documents`` loses, and a digest of what it keeps."""
    left = drop_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
