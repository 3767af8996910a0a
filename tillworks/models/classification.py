"""Logistic regression training and evaluation, shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.scratch import materialize

MAX_ITERATIONS = 30
TOLERANCE = 1e-4
# A small L2 penalty keeps the coefficients finite when the classes are separable.
REGULARIZATION = 1e-4
ROC_STEPS = 10_000


def fit_classifier(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression on a boolean label and return a probability column expression.

    Features must be finite. The expression can score any DataFrame with the feature columns. If
    either class is missing, it is a constant: the Laplace-smoothed positive rate.
    """
    labeled_df = materialize(
        examples.select(F.array(*features).alias("point"), label_col)
    )
    class_counts = dict(labeled_df.groupBy(label_col).count().collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))

    train_df = labeled_df.select(
        array_to_vector(F.col("point")), F.col(label_col).cast("double")
    )
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS, tol=TOLERANCE, regParam=REGULARIZATION
    )
    model = estimator.fit(train_df.toDF("features", "label"))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def evaluate_binary_classifier(
    predictions: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC and calibration (mean predicted probability vs. actual positive rate).

    Probabilities are bucketed into `ROC_STEPS` bins, which bounds the rows collected to the driver.
    """
    bins = (
        predictions.groupBy(F.floor(F.col(probability_col) * ROC_STEPS))
        .agg(
            F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum(probability_col)
        )
        .collect()
    )
    positives = negatives = concordant_pairs = expected_positives = 0
    for _, bin_positives, bin_negatives, probability_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        expected_positives += probability_sum
    count = positives + negatives
    return {
        "rows": count,
        "roc_auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": expected_positives / count if count else None,
        "actual_share": positives / count if count else None,
    }
