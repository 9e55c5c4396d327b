"""Predict the probability that the next minute closes higher from the current candle's features."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    unix_micros,
    when,
)

from wickwork.functions.clock import DAY, MINUTE, to_micros
from wickwork.models.linear import (
    TRAINING_END,
    Evaluation,
    linear_score,
    outer_product_sums,
    to_symmetric_matrix,
)
from wickwork.sequences.windows import with_overlapping_blocks
from wickwork.sinks.folders import materialize

# Each feature is 1000 times the log ratio of two prices.
FEATURES = {
    "body": ("close", "open"),
    "to_high": ("high", "close"),
    "to_low": ("close", "low"),
}

_MAX_PASSES = 100
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-6


def classify_direction(
    candles: DataFrame, training_end: datetime = TRAINING_END, penalty: float = 0.005
) -> Evaluation:
    """Fit one logistic regression across all symbols before `training_end` and score the rest.

    Minimises mean log loss plus an L2 term scaled by `penalty`; the intercept is not regularised.
    The reported losses are the test log losses of the model and of the training base rate.
    """
    examples = materialize(_build_examples(candles))
    is_train = col("window_start") < lit(training_end)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)

    weights = None
    log_odds = base_log_odds = lit(None).cast("double")
    base_rate = train_df.select(avg(col("went_up").cast("int"))).first()[0]
    if base_rate not in (None, 0, 1):
        intercept = float(np.log(base_rate / (1 - base_rate)))
        weights = _fit_newton(
            train_df, np.array([intercept] + [0.0] * len(FEATURES)), penalty
        )
        log_odds = linear_score(_features(), weights)
        base_log_odds = lit(intercept)

    losses = test_df.agg(
        avg(_log_loss(log_odds)).alias("model"),
        avg(_log_loss(base_log_odds)).alias("base_rate"),
    )
    scored = test_df.select(
        "symbol", "window_start", "went_up", _sigmoid(log_odds).alias("p_up")
    )
    return Evaluation(scored, weights, losses.first().asDict())


def _build_examples(candles: DataFrame) -> DataFrame:
    """Build features and the `went_up` label for candles followed by another one minute later."""
    reverse_time = -unix_micros("window_start")
    minute_us = to_micros(MINUTE)
    reverse_window = Window.partitionBy("block", "symbol").orderBy(reverse_time)
    next_close = F.max("close").over(
        reverse_window.rangeBetween(-minute_us, -minute_us)
    )
    features = (
        (1000 * log(col(numerator) / col(denominator))).alias(name)
        for name, (numerator, denominator) in FEATURES.items()
    )
    return (
        with_overlapping_blocks(candles, reverse_time, to_micros(DAY), minute_us)
        .withColumn("went_up", next_close > col("close"))
        .filter(col("is_own") & col("went_up").isNotNull())
        .select("symbol", "window_start", "went_up", *features)
    )


def _fit_newton(train_df: DataFrame, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Fit the weights using Newton's method with step halving.

    Each iteration runs one aggregation. With four weights, a few iterations reach full precision.
    """
    ridge = np.diag([0.0] + [penalty] * len(FEATURES))
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_PASSES):
        candidate = weights - step
        loss, gradient, hessian = _loss_gradient_hessian(train_df, candidate)
        loss += candidate @ ridge @ candidate
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(hessian + 2 * ridge, gradient + 2 * ridge @ weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights - step
    raise RuntimeError(f"the direction model did not converge in {_MAX_PASSES} passes")


def _loss_gradient_hessian(
    train_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian."""
    features = _features()
    probability = col("chance")
    residual = probability - col("went_up").cast("int")
    count, loss, gradient, hessian_sums = (
        train_df.withColumn("log_odds", linear_score(features, weights))
        .withColumn("chance", _sigmoid(col("log_odds")))
        .agg(
            F.count("*"),
            avg(_log_loss(col("log_odds"))),
            array(*(avg(residual * feature) for feature in features)),
            outer_product_sums(features, probability * (1 - probability)),
        )
        .first()
    )
    return (
        loss,
        np.array(gradient),
        to_symmetric_matrix(hessian_sums, len(features)) / count,
    )


def _features() -> list[Column]:
    return [lit(1.0), *map(col, FEATURES)]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_loss(log_odds: Column) -> Column:
    negative_margin = when(col("went_up"), -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
