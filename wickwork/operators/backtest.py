"""Backtests of moving-average crossover strategies on minute candles."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    signum,
    struct,
    when,
)

from wickwork.functions.clock import DAY
from wickwork.functions.measures import sum_if
from wickwork.sequences.scan import time_block_id, with_position
from wickwork.sequences.windows import with_overlapping_blocks

FAST_LENGTHS = (5, 10, 20)
SLOW_LENGTHS = (30, 60, 120)
FEE = 0.0004

# Rounding tolerance for comparing moving averages (relative to the close) and returns.
_TOLERANCE = 1e-9
_CANDLES_PER_BLOCK = 4_000


def crossover_backtest(
    candles: DataFrame,
    training_end: datetime,
    fast_lengths: Sequence[int] = FAST_LENGTHS,
    slow_lengths: Sequence[int] = SLOW_LENGTHS,
    fee: float = FEE,
) -> DataFrame:
    """Sum train and test returns, split at `training_end`, per symbol and pair of window lengths.

    A strategy goes long at the next open while its fast moving average of closes is above the slow
    one, and short while it is below. Each unit of position change costs `fee`. `chosen` marks the
    symbol's best strategy in training, with ties broken by the shortest lengths.
    """
    strategies = list(product(fast_lengths, slow_lengths))
    lengths = {*fast_lengths, *slow_lengths}
    lookback = max(lengths) + 2
    block_size = max(_CANDLES_PER_BLOCK, lookback)
    block_window = Window.partitionBy("block", "symbol").orderBy("position")

    def moving_average(length: int) -> Column:
        avg_close = avg("close").over(block_window.rowsBetween(1 - length, 0))
        return when(col("position") >= length - 1, avg_close)

    def signal(fast: int, slow: int) -> Column:
        ma_diff = col(f"mean_{fast}") - col(f"mean_{slow}")
        return when(
            F.abs(ma_diff) > _TOLERANCE * col("close"), signum(ma_diff)
        ).otherwise(0.0)

    def holding_struct(index: int, fast: int, slow: int) -> Column:
        current, previous = (
            coalesce(col(name)[index], lit(0.0)) for name in ("now", "before")
        )
        return struct(
            lit(fast).alias("fast_length"),
            lit(slow).alias("slow_length"),
            current.alias("held"),
            F.abs(current - previous).alias("traded"),
        )

    indexed = with_position(
        candles, ["symbol"], ["window_start"], time_block_id("window_start", DAY)
    )
    candle_return = coalesce(lead("open").over(block_window), "close") / col("open") - 1
    lagged_signals = {
        "now": lag("signals").over(block_window),
        "before": lag("signals", 2).over(block_window),
    }
    net_return = col("held") * col("move") - fee * col("traded")
    is_train = col("window_start") < lit(training_end)
    results = (
        with_overlapping_blocks(indexed, col("position"), block_size, lookback)
        .withColumns({f"mean_{length}": moving_average(length) for length in lengths})
        .withColumn("signals", array(*(signal(*strategy) for strategy in strategies)))
        .withColumns({"move": candle_return, **lagged_signals})
        # A candle's return needs the next open, so count it in the next candle's block.
        .filter((col("position") + 1 - col("block")).between(0, block_size - 1))
        .select(
            "*",
            inline(
                array(
                    *(
                        holding_struct(i, *strategy)
                        for i, strategy in enumerate(strategies)
                    )
                )
            ),
        )
        .groupBy("symbol", "fast_length", "slow_length")
        .agg(
            sum_if(is_train, net_return).alias("train_return"),
            sum_if(~is_train, net_return).alias("test_return"),
            count_if(col("traded") > 0).alias("position_changes"),
        )
    )
    symbol_window = Window.partitionBy("symbol")
    is_best = (
        col("train_return") >= F.max("train_return").over(symbol_window) - _TOLERANCE
    )
    ranking_window = symbol_window.orderBy(desc("chosen"), "fast_length", "slow_length")
    return results.withColumn("chosen", is_best).withColumn(
        "chosen", row_number().over(ranking_window) == 1
    )
