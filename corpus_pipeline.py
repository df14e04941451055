"""Prepare a document corpus for training, one written stage after another.

Quality rules drop poor documents, one document of each group of near duplicates stays, documents
that hold benchmark items go, credentials are masked, and what is left is packed
into sequences.  Every stage takes ``(spark, docs, data_dir)`` and works on all rows its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import drop_contaminated
from tarmac.llm.ngram_join import keep_one_of_each_group
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality_rules import keep_good_documents
from tarmac.llm.secret_scan import mask_secrets
from tarmac.llm.storage import stored

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; each stage is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
