"""Approximate aggregations that shuffle one mergeable sketch per task and group instead of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from wickwork.functions.clock import DAY, HOUR, floor_time, millis_between
from wickwork.operators.candles import explode_intervals
from wickwork.operators.feeds import notional

# 2**13 HyperLogLog registers give a relative error of about 1.2 percent.
_DISTINCT_SKETCH_BITS = 13
# Tracking this many items keeps the frequency sketch's error below 0.3 percent of the row count.
_TRACKED_SIZES = 1_500


def size_percentiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate trade notional percentiles per symbol, with a rank error of at most 1/accuracy."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return trades.groupBy("symbol").agg(
        count("*").alias("trades_count"),
        F.max(notional()).alias("max_notional"),
        *_percentiles(notional(), quantiles, accuracy),
    )


def latency_percentiles(ticks: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Estimate hourly exchange-to-collector and collector-to-producer latency percentiles."""
    latency_by_hop = create_map(
        lit("exchange_to_collector"),
        millis_between("event_ts", "collector_ts"),
        lit("collector_to_producer"),
        millis_between("collector_ts", "msg_ts"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        ticks.dropna(subset=["event_ts", "collector_ts"])
        .select("msg_ts", explode(latency_by_hop).alias("hop", "delay"))
        .groupBy(floor_time("msg_ts", HOUR).alias("window_start"), "hop")
        .agg(
            count("*").alias("messages"),
            count_if(col("delay") < 0).alias("negative"),
            *_percentiles(col("delay"), quantiles, accuracy),
        )
    )


def distinct_levels(levels: DataFrame) -> DataFrame:
    """Estimate distinct levels updated per symbol by day, and by week from the daily sketches."""
    daily_sketches = levels.groupBy(
        "symbol", floor_time("msg_ts", DAY).alias("window_start")
    ).agg(
        count("*").alias("level_changes"),
        hll_sketch_agg(xxhash64("side", "price"), _DISTINCT_SKETCH_BITS).alias(
            "sketch"
        ),
    )
    return (
        explode_intervals(daily_sketches, ["1d", "1w"])
        .groupBy("symbol", "interval_name", "window_start")
        .agg(
            F.sum("level_changes").alias("level_changes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_levels"),
        )
    )


def frequent_sizes(
    trades: DataFrame, min_share: float = 0.015, min_trades: int = 100
) -> DataFrame:
    """Return quantities estimated to account for at least `min_share` of a symbol's trades."""
    k = int(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k", col("quantity"), lit(k), lit(max(_TRACKED_SIZES, 20 * k))
    )
    return (
        trades.groupBy("symbol")
        .agg(count("*").alias("symbol_trades"), top_k.alias("commonest"))
        .filter(col("symbol_trades") >= min_trades)
        .select("*", inline("commonest").alias("quantity", "estimated_trades"))
        .filter(col("estimated_trades") >= min_share * col("symbol_trades"))
        .select("symbol", "quantity", "symbol_trades", "estimated_trades")
    )


def _percentiles(
    value: Column, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return one named column per quantile, all computed from a single sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
