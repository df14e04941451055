"""Model storage: a fitted pipeline (encoders plus model) saved as one unit.

A model folder holds numbered versions (``v000001``, ``v000002``...).  Saving
into a folder that already holds a model is refused unless ``overwrite`` is
asked for, in which case a new version is added; loading picks the newest
complete version.  Nothing is ever deleted, so a reader never sees a model
half-replaced and an earlier model stays available.

Where several versions compete, one is promoted: scoring jobs load that one.  A promotion
is an empty file named after its number and the version, so it takes effect
at once or not at all, and an older model can be promoted again.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v(\d{6})$")
_PROMOTED = re.compile(r"^promoted-(\d{6})-(v\d{6})$")
_DONE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE))
            found.append((int(m.group(1)), done))
    return sorted(found)


def model_exists(spark: SparkSession, path: str) -> bool:
    return any(done for _, done in _versions(spark, path))


def _promotions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    fs, hpath, _ = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted((int(m.group(1)), m.group(2)) for m in map(_PROMOTED.match, names) if m)


def promote(spark: SparkSession, version_folder: str) -> None:
    """Let scoring jobs use the saved version in ``version_folder``, as returned by :func:`save_model`, from now on."""
    path, _, version = version_folder.rpartition("/")
    if not any(done and f"v{n:06d}" == version for n, done in _versions(spark, path)):
        raise FileNotFoundError(f"no complete model at {version_folder}")
    earlier = _promotions(spark, path)
    number = earlier[-1][0] + 1 if earlier else 1
    fs, target, _ = _fs(spark, f"{path}/promoted-{number:06d}-{version}")
    fs.create(target).close()


def load_promoted(spark: SparkSession, path: str) -> PipelineModel:
    """Load the version promoted last at ``path``."""
    promotions = _promotions(spark, path)
    if not promotions:
        raise FileNotFoundError(f"no promoted model at {path}")
    return PipelineModel.load(f"{path.rstrip('/')}/{promotions[-1][1]}")


def refuse_existing(spark: SparkSession, path: str, overwrite: bool = False) -> None:
    """Raise ``FileExistsError`` when ``path`` holds a complete model, unless ``overwrite`` is true."""
    if not overwrite and model_exists(spark, path):
        raise FileExistsError(f"a model is already saved at {path}; pass overwrite=True to replace it")


def save_model(model, path: str, overwrite: bool = False) -> str:
    """Save ``model`` (a ``PipelineModel`` or any ML model) to the folder ``path``.

    Raises ``FileExistsError`` when the folder already holds a complete model and
    ``overwrite`` is false.  Returns the folder of the written version.
    """
    spark = SparkSession.getActiveSession()
    refuse_existing(spark, path, overwrite)
    versions = _versions(spark, path)
    number = (versions[-1][0] + 1) if versions else 1
    target = f"{path.rstrip('/')}/v{number:06d}"
    if not isinstance(model, PipelineModel):
        model = PipelineModel(stages=[model])
    model.write().save(target)
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, _DONE)).close()
    return target


def load_model(path: str) -> PipelineModel:
    """Load the newest complete version saved at ``path`` as a ``PipelineModel``."""
    spark = SparkSession.getActiveSession()
    complete = [n for n, done in _versions(spark, path) if done]
    if not complete:
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(f"{path.rstrip('/')}/v{complete[-1]:06d}")
