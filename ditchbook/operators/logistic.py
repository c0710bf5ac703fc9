"""Logistic regression on labelled data."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.sources.scratch import materialize

_REGULARIZATION = 0.001

# Floating-point sums across partitions vary slightly between runs. Rounding the weights keeps
# the scores reproducible.
_WEIGHT_DIGITS = 4


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``.

    Duplicate examples are aggregated and weighted by count, so with low-cardinality features each
    optimizer iteration is cheap regardless of input size. With no training data, it predicts 0.5.
    """
    columns = [F.col(name).cast("double") for name in (*features, label)]
    pseudo_examples = training_df.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in features], F.col("id").cast("double")
    )
    weighted_examples = (
        training_df.select(columns)
        .union(pseudo_examples)
        .groupBy(*features, label)
        .count()
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = GeneralizedLinearRegression(
        family="binomial", labelCol=label, weightCol="count", regParam=_REGULARIZATION
    ).fit(assembler.transform(materialize(weighted_examples)))

    log_odds = F.lit(round(model.intercept, _WEIGHT_DIGITS))
    for column, weight in zip(columns, model.coefficients.toArray().tolist()):
        log_odds += column * round(weight, _WEIGHT_DIGITS)
    return 1 / (1 + F.exp(-log_odds))
