"""Linear models over a small set of named feature columns.

Models are fitted from normal equations aggregated on the executors, so all training rows are used and the
result does not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_L2_PENALTY = 1e-3
_TOLERANCE = 1e-2


def fit_logistic_regression(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic model whose ``prediction`` is the probability that the boolean ``label_col`` is true."""
    return _fit_glm(
        training_df, feature_cols, label_col, "binomial", without_examples=0.5
    )


def fit_linear_regression(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a least-squares model whose ``prediction`` estimates ``label_col``."""
    return _fit_glm(
        training_df, feature_cols, label_col, "gaussian", without_examples=0.0
    )


def _fit_glm(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: str,
    without_examples: float,
) -> PipelineModel:
    labelled = training_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).persist()
    try:
        min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            constant = without_examples if min_label is None else min_label
            statement = f"SELECT *, double({constant!r}) AS prediction FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=statement)])
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        regression = GeneralizedLinearRegression(
            family=family, regParam=_L2_PENALTY, tol=_TOLERANCE
        )
        return Pipeline(stages=[assembler, regression]).fit(labelled)
    finally:
        labelled.unpersist()
