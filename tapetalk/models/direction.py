"""Predict the probability that a stock rises on its next trading day from prior comments."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit, log1p

from tapetalk.stores.scratch import materialize_with_metrics


def forecast_direction(
    daily_signals: DataFrame, train_before: date, reg_param: float = 0.01
) -> DataFrame:
    """Fit one logistic regression on days before ``train_before`` and predict ``up_probability`` for the rest.

    ``daily_signals`` comes from :func:`tapetalk.operators.signals.with_prior_sentiment`; rows without prior
    sentiment are dropped. The features are prior sentiment and ln(1 + comment count), unscaled, with L2
    regularization of strength ``reg_param``. The probability is null unless the training set has both classes.
    """
    went_up = col("went_up")
    is_training = col("trade_date") < train_before
    examples, metrics = materialize_with_metrics(
        daily_signals.filter(col("prior_sentiment").isNotNull()).select(
            "ticker",
            "trade_date",
            (col("daily_return") > 0).alias("went_up"),
            "prior_sentiment",
            log1p("comment_count").alias("volume"),
        ),
        rises=count_if(is_training & went_up),
        others=count_if(is_training & ~went_up),
    )
    probability = lit(None).cast("double")
    if metrics["rises"] and metrics["others"]:
        training = examples.filter(is_training).select(
            array_to_vector(array("prior_sentiment", "volume")).alias("features"),
            went_up.cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-12
        ).fit(training)
        sentiment_coef, volume_coef = model.coefficients.toArray().tolist()
        margin = (
            model.intercept
            + sentiment_coef * col("prior_sentiment")
            + volume_coef * col("volume")
        )
        probability = 1 / (1 + exp(-margin))
    return examples.filter(~is_training).select(
        "ticker", "trade_date", "went_up", probability.alias("up_probability")
    )
