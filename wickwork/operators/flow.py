"""Trade flow metrics: taker volumes, volume profiles and late-arrival statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log,
    max_by,
    struct,
    when,
)

from wickwork.functions.clock import seconds_between, utc_date
from wickwork.functions.measures import sum_if
from wickwork.operators.candles import CANDLE_KEY
from wickwork.operators.feeds import RECORD_ID, notional
from wickwork.sequences.scan import (
    max_of,
    numeric_block_id,
    with_running_aggregates,
    sum_of,
)
from wickwork.sinks.folders import materialize

CANDIDATE_DELAYS_S = (0, 1, 5, 30, 60, 120, 600, 3600)


def taker_volumes() -> list[Column]:
    """Return aggregates for taker buy and sell volume, excluding trades with an unknown side."""
    return [
        sum_if(~col("is_buyer_maker"), "quantity").alias("buy_volume"),
        sum_if(col("is_buyer_maker"), "quantity").alias("sell_volume"),
    ]


def taker_flow(trades: DataFrame) -> DataFrame:
    """Compute VWAP and taker volumes per minute and cumulatively within each UTC day."""
    running_day_window = (
        Window.partitionBy(utc_date("window_start"), "symbol")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_total(name: str) -> Column:
        return F.sum(name).over(running_day_window)

    minute_totals = trades.groupBy(*CANDLE_KEY).agg(
        F.sum("quantity").alias("volume"),
        F.sum(notional()).alias("notional"),
        *taker_volumes(),
    )
    return minute_totals.select(
        "symbol",
        "window_start",
        "volume",
        (col("notional") / col("volume")).alias("vwap"),
        "buy_volume",
        "sell_volume",
        (running_total("notional") / running_total("volume")).alias("day_vwap"),
        running_total("buy_volume").alias("day_buy_volume"),
        running_total("sell_volume").alias("day_sell_volume"),
    )


def volume_profile(trades: DataFrame) -> DataFrame:
    """Compute the highest-volume price and volume-weighted price percentiles per symbol and day.

    Reports the 15th, 50th and 85th percentiles. Quantities are summed as decimals with scale 8,
    so tie and threshold comparisons are exact.
    """
    decimal_type = "decimal(34,8)"
    day_key = ["trade_date", "symbol"]
    by_price = materialize(
        trades.groupBy("price", utc_date("event_ts").alias("trade_date"), "symbol").agg(
            F.sum(col("quantity").try_cast(decimal_type)).alias("volume")
        )
    )
    totals = by_price.groupBy(*day_key).agg(
        F.sum("volume").try_cast(decimal_type).alias("day_volume")
    )
    price_bucket = floor(100 * log("price"))
    cumulative_volumes = with_running_aggregates(
        by_price,
        day_key,
        ["price"],
        price_bucket,
        {"so_far": sum_of("volume")},
        inclusive=True,
    )

    def price_at_percentile(percentile: int) -> Column:
        meets_threshold = (
            col("so_far").try_cast(decimal_type) * 100 >= col("day_volume") * percentile
        )
        return F.min(when(meets_threshold, col("price")))

    return (
        cumulative_volumes.join(totals, day_key)
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("price_levels"),
            max_by("price", struct("volume", -col("price"))).alias("busiest_price"),
            F.max("volume").cast("double").alias("busiest_volume"),
            price_at_percentile(15).alias("band_low"),
            price_at_percentile(50).alias("median_price"),
            price_at_percentile(85).alias("band_high"),
        )
    )


def lateness_profile(
    trades: DataFrame, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Summarize the late trades that each candidate watermark delay would drop.

    Lateness is measured against the maximum event time previously seen in the trade's partition.
    """
    arrivals = materialize(
        trades.select(*RECORD_ID, *CANDLE_KEY, "event_ts", notional().alias("notional"))
    )
    with_max_event_ts = with_running_aggregates(
        arrivals,
        ["partition_id"],
        ["msg_offset"],
        numeric_block_id(col("msg_offset")),
        {"newest": max_of("event_ts")},
    )
    lateness = seconds_between("event_ts", "newest")
    per_candle = with_max_event_ts.groupBy(*CANDLE_KEY).agg(
        count("*").alias("trades"),
        *(count_if(lateness > delay).alias(f"late_{delay}") for delay in delays_s),
        *(
            sum_if(lateness > delay, "notional").alias(f"notional_{delay}")
            for delay in delays_s
        ),
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    profile = (
        struct(
            lit(delay).alias("delay_s"),
            sum_or_zero("trades").alias("trades"),
            sum_or_zero(f"late_{delay}").alias("late_trades"),
            count_if(col(f"late_{delay}") > 0).alias("candles_affected"),
            sum_or_zero(f"notional_{delay}").alias("late_notional"),
        )
        for delay in delays_s
    )
    return per_candle.agg(array(*profile).alias("profile")).select(inline("profile"))
