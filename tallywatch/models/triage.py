"""Triage: a logistic regression trained on past reviews to predict which anomalies are real errors."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log1p

from tallywatch.functions.times import (
    timestamp_literal,
    truncate_to_day,
    is_month_end,
    is_weekend,
)
from tallywatch.operators.reviews import labels
from tallywatch.schemas import TIMESTAMP
from tallywatch.session import checkpoint

# Gradient summation order is nondeterministic. Rounding the weights keeps that noise out of the probabilities.
_WEIGHT_DIGITS = 5


def features() -> list[Column]:
    """Return feature expressions for a stored anomaly: deviation, magnitude, round amounts and posting time."""
    amount = col("amount")
    hour = F.hour("dtmdate")
    has_time_of_day = col("dtmdate") != truncate_to_day("dtmdate").cast(TIMESTAMP)
    columns = [
        log1p(greatest("pct_diff_from_avg", lit(0))),
        log1p(F.abs(amount)),
        amount % 1 == 0,
        amount % 100 == 0,
        is_weekend("dtmdate"),
        is_month_end("dtmdate"),
        has_time_of_day & ~hour.between(6, 21),
    ]
    return [column.cast("double") for column in columns]


def fit(labelled_df: DataFrame) -> Column:
    """Fit the model and return the probability of a true ``label`` as an expression over history table columns.

    Falls back to the Laplace-smoothed base rate unless the training data contains both classes.
    """
    feature_columns = features()
    feature_vector = array_to_vector(array(*feature_columns))
    training_df = checkpoint(
        labelled_df.select(feature_vector.alias("features"), col("label").cast("int"))
    )
    num_examples, num_positives = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=1 / num_examples).fit(training_df)
    terms = (
        round(float(weight), _WEIGHT_DIGITS) * feature
        for weight, feature in zip(model.coefficients, feature_columns)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, _WEIGHT_DIGITS)))))


def rank_for_review(
    history_df: DataFrame, reviews_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on runs before ``cutoff`` and predict a ``probability`` for each anomaly detected on or after it."""
    labels_df = labels(reviews_df)
    is_recent = col("detection_date") >= timestamp_literal(cutoff)
    probability = fit(history_df.where(~is_recent).join(labels_df, "anomaly_id"))
    predictions_df = history_df.where(is_recent).select(
        "anomaly_id", probability.alias("probability")
    )
    return predictions_df.join(labels_df, "anomaly_id", "left")
