"""The late-departure model as one pipeline: category dictionaries, the eight inputs and logistic regression.

It scores flights from any source.  A carrier or origin that the dictionaries do not hold has no
index, so such flights are marked, not scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import valid_hour
from tarmac.models.common import class1_probability
from tarmac.models.scoring import INVALID, SCORED, UNSEEN
from tarmac.operators.encoding import CATEGORY_COLUMNS, CLASSIFICATION_FEATURES, index_name

#: Inputs as flights deliver them; the distance comes as ``km``.
_INPUTS = ("mon", "dom", "dow", "carrier", "org", "km", "depart", "duration")


def late_risk_pipeline(indexer: StringIndexerModel, model: LogisticRegressionModel) -> PipelineModel:
    """``indexer`` gives unknown values an index of their own, which :func:`late_risk` looks for."""
    known = indexer.copy().setHandleInvalid("keep")
    assembler = VectorAssembler(inputCols=list(CLASSIFICATION_FEATURES), outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[known, assembler, model])


def late_risk(pipeline: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add ``status`` and the class-1 ``probability`` to ``flights``.

    ``invalid`` flights miss an input or have no departure hour within the day,
    those of an ``unseen_category`` have an unknown carrier or origin; neither has a probability.
    """
    present = F.lit(True)
    for c in _INPUTS:
        present = present & F.col(c).isNotNull()
    seen = F.lit(True)
    for c, labels in zip(CATEGORY_COLUMNS, pipeline.stages[0].labelsArray, strict=True):
        seen = seen & (F.col(index_name(c)) < len(labels))
    status = F.when(~(present & valid_hour("depart")), INVALID).when(~seen, UNSEEN).otherwise(SCORED)
    scored = pipeline.transform(flights).withColumn("status", status)
    return scored.select(*flights.columns, "status", F.when(F.col("status") == SCORED, class1_probability()).alias("probability"))
