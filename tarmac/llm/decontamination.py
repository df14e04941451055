"""Find documents that contain benchmark items, by size-partitioned MinHash containment search.

A benchmark item is short and a document may be long, so their Jaccard similarity
says little; what counts is the share of the item's shingles that the document
holds.  Items are partitioned by size.  The sketch of an item with ``n`` shingles is
its ``n - ceil(0.75 n) + 1`` least hashes: a text that holds three quarters of the
item holds one of them at least, so no such text is missed.  A document probes
the partitions whose items it is long enough to hold, with its shingles up to
the largest hash in their sketches.  Candidates are verified by exact shingle containment.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

WIDTH = 5
PERCENT = 75


def shingles(text: Column) -> Column:
    """The distinct hashes of all 5-word windows, ignoring case; of a shorter text that of all its words.

    Null and wordless texts have none.
    """

    def windows(words: Column) -> Column:
        n = F.greatest(F.size(words) - (WIDTH - 1), F.lit(1))
        return F.when(
            F.size(words) > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(words, i, F.lit(WIDTH))))
        ).otherwise(F.array().cast("array<bigint>"))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    # As an element of an array the words are computed once, not once per window.
    return F.array_distinct(F.element_at(F.transform(F.array(words), windows), 1))


def _needed(n: Column) -> Column:
    return F.ceil(n * PERCENT / 100)


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, n_shingles, containment`` where a text holds 75 % of an item's shingles or more.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  Items and
    texts without words match nothing.  Rows that repeat both id and text are reported once.
    """
    items = benchmark.select("item_id", shingles(F.col("text")).alias("item_shingles")).where("size(item_shingles) > 0").distinct()
    n = F.size("item_shingles")
    sketch = F.slice(F.array_sort("item_shingles"), F.lit(1), (n - _needed(n) + 1).cast("int"))
    items = stored(items.select("*", sketch.alias("sketch"), F.floor(F.log2(n)).alias("partition")), "benchmark_items")
    # One row for each power of two that an item's size can fall between.
    partitions = items.groupBy("partition").agg(F.min(_needed(F.size("item_shingles"))).alias("least"), F.max(F.array_max("sketch")).alias("cutoff")).collect()

    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    held = docs.select("doc_id", "text_hash", shingles(F.col("text")).alias("held"))
    cutoff = F.greatest(
        *[F.when(F.size("held") >= p.least, F.lit(p.cutoff)) for p in partitions], F.lit(None).cast("long"), F.lit(None).cast("long")
    )
    probes = held.select("doc_id", "text_hash", "held", cutoff.alias("cutoff")).where("cutoff is not null")
    probes = probes.select("doc_id", "text_hash", F.explode(F.filter("held", lambda h: h <= F.col("cutoff"))).alias("hash"))
    sketches = items.select("item_id", F.explode("sketch").alias("hash"))
    candidates = stored(probes.join(sketches, "hash").select("doc_id", "text_hash", "item_id").distinct(), "containment_candidates")

    found = candidates.select("doc_id", "text_hash").distinct().withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (docs["text_hash"] == found["found_hash"])
    texts = docs.join(found, same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    texts = texts.select("text_hash", "doc_id", shingles(F.col("text")).alias("held"))
    pairs = candidates.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = texts["doc_id"].eqNullSafe(pairs["found_id"]) & (texts["text_hash"] == pairs["found_hash"])
    both = F.size(F.array_intersect("item_shingles", "held"))
    checked = texts.join(pairs, same).join(items.select("item_id", "item_shingles"), "item_id")
    return checked.select(
        "doc_id", "text_hash", "item_id", F.size("item_shingles").alias("n_shingles"), both.alias("both")
    ).where(F.col("both") * 100 >= F.col("n_shingles") * PERCENT).select(
        "doc_id", "text_hash", "item_id", "n_shingles", (F.col("both") / F.col("n_shingles")).alias("containment")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that hold no item of the ``benchmark`` table in ``data_dir``."""
    found = contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = stored(found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(found, same, "left_anti")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contained_items(docs, benchmark).drop("text_hash")
