"""Where jobs write their tables, models and streaming checkpoints.

Every job output lives below the shared folder the cluster names in
``spark.checkpoint.dir``: on a cluster that is a distributed file system that
every executor can reach.  Each run writes into a fresh, uniquely named folder,
so a job never has to delete or overwrite an earlier result.
"""

from __future__ import annotations

import hashlib
import pathlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_ROOT_NAME = "tarmac"


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, without a trailing slash.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    cluster must name one: executors on other machines cannot reach a local
    folder.  Only in local mode, where every task runs on this machine, is a
    fresh folder under the system temporary directory taken when none is set.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf:
        conf = sc.getCheckpointDir()
    if not conf and (sc.master == "local" or sc.master.startswith("local[")):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        conf = sc.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their "
            "outputs and checkpoints"
        )
    return conf.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame ``checkpoint()`` at the shared folder if it is not yet set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/" + _ROOT_NAME + "/checkpoints")


def code_version() -> str:
    """A digest of this package's source, so published results are tied to the code that made them.

    The corpus operators in ``llm`` publish nothing, so changes there keep all results.
    """
    global _CODE_VERSION
    if _CODE_VERSION is None:
        root = pathlib.Path(__file__).resolve().parent
        digest = hashlib.sha1()
        for path in sorted(p for p in root.rglob("*.py") if p.relative_to(root).parts[0] != "llm"):
            digest.update(path.relative_to(root).as_posix().encode("utf-8"))
            digest.update(path.read_bytes())
        _CODE_VERSION = digest.hexdigest()[:12]
    return _CODE_VERSION


_CODE_VERSION: str | None = None


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, used to keep outputs apart."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def new_run_id() -> str:
    """A sortable, unique run identifier: UTC time then random hex."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for ``job`` below the shared root; ``parts`` are appended."""
    return "/".join([shared_root(spark), _ROOT_NAME, job, *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return job_folder(spark, job, "runs", new_run_id())


def data_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A tag that changes whenever a file under ``paths`` is added, resized or rewritten.

    Built from file-system metadata only (names, lengths, modification times),
    so it costs a listing, not a scan.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]
