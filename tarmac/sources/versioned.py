"""Append-only versioned tables on any Hadoop-compatible file system.

A versioned table is a folder of numbered Parquet snapshots.  Each write goes
to its own attempt folder (``v000000007-<random>``) and is marked complete by an
empty ``_COMPLETE`` file written after its data.  Readers take the newest
complete snapshot, so a crashed writer never exposes a partial table, a replayed
write never mixes with an earlier attempt, and nothing is deleted or rewritten
in place.  This is how upserts are published without a table format that
supports MERGE.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{9})-[0-9a-f]+$")
_DONE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _complete(spark: SparkSession, path: str) -> dict[int, str]:
    """Version number -> folder of one complete attempt."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE)):
            found.setdefault(int(m.group(1)), f"{path.rstrip('/')}/{name}")
    return found


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(_complete(spark, path))


def read_version(spark: SparkSession, path: str, version: int | None = None, schema=None) -> DataFrame | None:
    """Snapshot ``version`` (default: the newest complete one), or None if there is none."""
    found = _complete(spark, path)
    if version is None:
        if not found:
            return None
        version = max(found)
    if version not in found:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(found[version])


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete versions with their ``version``, or None if there is none.

    For tables whose versions hold only what changed.
    """
    found = _complete(spark, path)
    if not found:
        return None
    number = F.regexp_extract("_metadata.file_path", r".*/v(\d{9})-[0-9a-f]+/", 1)
    return spark.read.parquet(*found.values()).withColumn("version", number.cast("long"))


def latest_before(spark: SparkSession, path: str, version: int) -> int | None:
    """The newest complete version strictly below ``version``."""
    older = [v for v in _complete(spark, path) if v < version]
    return max(older) if older else None


def latest_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version at ``path``, or None."""
    found = _complete(spark, path)
    return found[max(found)] if found else None


def publish_folder(spark: SparkSession, path: str, version: int, write) -> str:
    """Create version ``version`` at ``path`` by calling ``write(folder)``, then mark it complete.

    Returns the existing folder instead when that version is already complete.
    """
    found = _complete(spark, path)
    if version in found:
        return found[version]
    target = f"{path.rstrip('/')}/v{version:09d}-{uuid.uuid4().hex[:12]}"
    write(target)
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, _DONE)).close()
    return target


def write_version(df: DataFrame, path: str, version: int) -> str:
    """Write ``df`` as snapshot ``version`` unless that snapshot is already complete.

    A version's content is a function of its inputs, so a replay that finds the
    version complete does nothing; one that finds only a crashed attempt writes a
    new attempt beside it.
    """
    return publish_folder(df.sparkSession, path, version, lambda target: df.write.parquet(target))
