"""Category indexing, binning, indicator encoding and feature assembly.

Category dictionaries are fitted with ``StringIndexer`` (most frequent value
first, equal counts in code-point order), bins with ``Bucketizer`` and
indicators with ``OneHotEncoder`` (last level dropped), so the fitted encoders
can be saved with a model as one ``PipelineModel``.  Fitting a dictionary is one
distributed count per distinct value; only the vocabulary reaches the driver,
and it is the size of the model's indicator blocks, not of the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import DEPARTURE_SPLITS, indicator_array

CATEGORY_COLUMNS = ("carrier", "org")

# The eight classification inputs, in vector order.
CLASSIFICATION_FEATURES = ("mon", "dom", "dow", "carrier_idx", "org_idx", "km", "depart", "duration")

# The regression inputs: the two category indexes are replaced by indicator blocks
# and the target (duration) is not an input.
REGRESSION_FEATURES = ("mon", "dom", "dow", "carrier_dummy", "org_dummy", "km", "depart")


def index_name(column: str) -> str:
    return f"{column}_idx"


def dummy_name(column: str) -> str:
    return f"{column}_dummy"


def fit_category_index(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, handle_invalid: str = "error"
) -> StringIndexerModel:
    """Number each column's distinct values from 0 by falling frequency.

    Equal counts are ordered by ascending value; values are compared exactly, so
    case and spaces make different categories.  NULL or an unseen value raises
    unless ``handle_invalid`` says otherwise.
    """
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[index_name(c) for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(df)


def departure_bucketizer(
    input_col: str = "depart", output_col: str = "depart_bucket"
) -> Bucketizer:
    """Eight three-hour bins; the last bin includes 24.  NaN or out-of-range input raises."""
    return Bucketizer(
        splits=list(DEPARTURE_SPLITS), inputCol=input_col, outputCol=output_col, handleInvalid="error"
    )


def fit_one_hot(df: DataFrame, index_columns: Sequence[str], output_columns: Sequence[str]) -> OneHotEncoderModel:
    """k levels to k-1 indicator slots; the highest index becomes the all-zero vector.

    The level counts come from the index columns' metadata (set by
    ``StringIndexer`` and ``Bucketizer``), so no data pass is needed.
    """
    return OneHotEncoder(
        inputCols=list(index_columns), outputCols=list(output_columns), dropLast=True
    ).fit(df)


def fit_regression_encoders(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> PipelineModel:
    """Category dictionaries plus indicator encoders, as one saveable pipeline."""
    indexer = fit_category_index(clean, columns)
    indexed = indexer.transform(clean)
    one_hot = fit_one_hot(indexed, [index_name(c) for c in columns], [dummy_name(c) for c in columns])
    return PipelineModel(stages=[indexer, one_hot])


def regression_assembler(output_col: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(REGRESSION_FEATURES), outputCol=output_col, handleInvalid="error")


def classification_features(output_col: str = "features") -> "F.Column":
    """The eight classification inputs as an array of doubles, in vector order."""
    return F.array(*[F.col(c).cast("double") for c in CLASSIFICATION_FEATURES]).alias(output_col)


def as_array(vector_col: str) -> "F.Column":
    """A vector column as ``ARRAY<DOUBLE>`` (dense, every slot present)."""
    return vector_to_array(F.col(vector_col), "float64")


def category_labels(indexer: StringIndexerModel) -> dict:
    """Column name -> labels in index order, from a fitted dictionary."""
    return dict(zip(indexer.getInputCols(), indexer.labelsArray))


def category_counts(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value, row_count, idx, levels`` for every distinct category value.

    ``idx`` follows the same rule as :func:`fit_category_index` (falling count,
    then ascending value).  The count is a partial-then-final aggregate; the
    numbering window only sees one row per distinct value of one column.
    """
    stacked = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    order = Window.partitionBy("column_name").orderBy(F.desc("row_count"), F.asc("value"))
    whole = Window.partitionBy("column_name")
    return counts.select(
        "column_name",
        "value",
        "row_count",
        (F.row_number().over(order) - 1).cast("double").alias("idx"),
        F.count(F.lit(1)).over(whole).alias("levels"),
    )


def encoding_lookup(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Each distinct category value with its row count, index and indicator vector."""
    counts = category_counts(clean, columns)
    return counts.select(
        "column_name",
        "value",
        "row_count",
        "idx",
        indicator_array(F.col("idx").cast("int"), F.col("levels").cast("int")).alias("indicator"),
    )


def top_categories(clean: DataFrame, k: int = 5, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The ``k`` most frequent values of each category column with their indexes."""
    counts = category_counts(clean, columns)
    return counts.where(F.col("idx") < k).select("column_name", "value", "idx", "row_count")
