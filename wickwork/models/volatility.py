"""Forecast the next minute's price range from historical ranges."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log

from wickwork.functions.clock import DAY, MINUTE, shift
from wickwork.functions.measures import BASIS_POINTS
from wickwork.models.linear import (
    TRAINING_END,
    Evaluation,
    linear_score,
    outer_product_sums,
    to_symmetric_matrix,
)
from wickwork.sequences.scan import last_of, sum_of, time_block_id, with_position
from wickwork.sequences.smoothing import with_decayed_sums
from wickwork.sinks.folders import materialize

# Decay factors for EWMAs of past ranges, with effective windows of about 3, 10 and 50 candles.
_DECAY_FACTORS = {"short_bps": 0.7, "medium_bps": 0.9, "long_bps": 0.98}
FEATURES = ("naive_bps", *_DECAY_FACTORS, "lifetime_bps")


def forecast_range(
    candles: DataFrame, training_end: datetime = TRAINING_END
) -> Evaluation:
    """Fit one least-squares model on each symbol's last range and averages over several horizons.

    Forecasts use only earlier candles. The reported losses are the test mean squared errors of the
    model and two baselines: the previous range and the training mean.
    """
    examples = materialize(_build_examples(candles))
    is_train = col("window_start") < lit(training_end)
    actual = col("actual_bps")
    features = [lit(1.0), *map(col, FEATURES)]

    weights = None
    forecast = training_mean = lit(None).cast("double")
    sums = (
        examples.filter(is_train)
        .select(outer_product_sums([*features, actual]))
        .first()[0]
    )
    if sums[0]:
        moments = to_symmetric_matrix(sums, len(features) + 1)
        weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[0]
        forecast = greatest(linear_score(features, weights), lit(0.0))
        training_mean = lit(float(moments[0, -1] / moments[0, 0]))

    scored = examples.filter(~is_train).select(
        "symbol", "window_start", actual, "naive_bps", forecast.alias("forecast_bps")
    )
    predictions = {
        "model": col("forecast_bps"),
        "naive": col("naive_bps"),
        "training_mean": training_mean,
    }
    mse_exprs = (
        avg((pred - actual) ** 2).alias(name) for name, pred in predictions.items()
    )
    return Evaluation(scored, weights, scored.agg(*mse_exprs).first().asDict())


def _build_examples(candles: DataFrame) -> DataFrame:
    """Build the features and target range for candles that follow another by exactly one minute."""
    position = col("position")
    indexed = with_position(
        candles.withColumn("actual_bps", BASIS_POINTS * log(col("high") / col("low"))),
        ["symbol"],
        ["window_start"],
        time_block_id("window_start", DAY),
        {
            "previous_start": last_of("window_start"),
            "naive_bps": last_of("actual_bps"),
            "total_bps": sum_of("actual_bps"),
        },
    )
    terms = {
        name: ((1 - decay) * col("naive_bps"), decay)
        for name, decay in _DECAY_FACTORS.items()
    }

    def bias_corrected_ewma(name: str) -> Column:
        return (col(name) / (1 - F.pow(lit(_DECAY_FACTORS[name]), position))).alias(
            name
        )

    return (
        with_decayed_sums(indexed, "symbol", terms)
        .filter(col("window_start") == shift("previous_start", MINUTE))
        .select(
            "symbol",
            "window_start",
            "actual_bps",
            "naive_bps",
            *map(bias_corrected_ewma, _DECAY_FACTORS),
            (col("total_bps") / position).alias("lifetime_bps"),
        )
    )
