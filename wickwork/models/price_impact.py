"""Estimate the one-minute price impact of taker order flow imbalance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from wickwork.functions.measures import BASIS_POINTS
from wickwork.operators.candles import minute_candles
from wickwork.operators.flow import taker_volumes

_MIN_SPAN = 1e-9


def fit_price_impact(trades: DataFrame, min_examples: int = 5) -> DataFrame:
    """Fit a per-symbol OLS regression of minute log returns, in basis points, on flow imbalance.

    Each example is a minute with at least two trades whose side is known.
    """
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    examples = (
        minute_candles(trades.dropna(subset=["is_buyer_maker"]), *taker_volumes())
        .filter(col("trades_count") >= 2)
        .select(
            "symbol",
            ((buy_volume - sell_volume) / (buy_volume + sell_volume)).alias(
                "imbalance"
            ),
            (BASIS_POINTS * log(col("close") / col("open"))).alias("move"),
        )
    )

    def has_variation(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) >= _MIN_SPAN

    regression_cols = ("move", "imbalance")
    fits = examples.groupBy("symbol").agg(
        count("*").alias("examples"),
        when(has_variation("imbalance"), regr_slope(*regression_cols)).alias("slope"),
        when(has_variation("imbalance"), regr_intercept(*regression_cols)).alias(
            "intercept"
        ),
        when(
            has_variation("imbalance") & has_variation("move"),
            regr_r2(*regression_cols),
        ).alias("r_squared"),
    )
    return fits.filter(col("examples") >= min_examples)
