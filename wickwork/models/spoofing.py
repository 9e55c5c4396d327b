"""Detect very large order book levels (walls) that are pulled unfilled as the price approaches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    log2,
    max_by,
    posexplode,
    struct,
    when,
)

from wickwork.functions.clock import seconds_between, utc_date
from wickwork.functions.measures import BASIS_POINTS
from wickwork.operators.book import LEVEL_KEY, LEVEL_ORDER
from wickwork.operators.feeds import TRADE_ORDER, notional, sanitized_event_time
from wickwork.operators.skew import prefilter_by_keys
from wickwork.operators.whales import WHALE_NOTIONAL
from wickwork.sequences.scan import (
    last_of,
    asof_join,
    with_running_aggregates,
    sum_of,
    time_block_id,
    with_rank,
)
from wickwork.sinks.folders import materialize

# A level counts as pulled if at most this fraction remains, and as unfilled if at most this
# fraction traded.
NEGLIGIBLE_SHARE = 0.1


def find_pulled_walls(
    levels: DataFrame, threshold: float = WHALE_NOTIONAL
) -> DataFrame:
    """Find levels that reached a notional of `threshold` and were then almost entirely removed.

    A wall starts when it first reaches the threshold and ends when only a negligible fraction of its
    last qualifying size remains, regardless of duration or resizing. `quantity` is its peak size.
    Updates to a level with the same timestamp are deduplicated, as only the last was ever visible.
    """
    quantity = col("quantity")
    is_large = notional() >= threshold
    visible_levels = materialize(
        levels.groupBy("msg_ts", *LEVEL_KEY).agg(
            max_by(quantity, struct(*LEVEL_ORDER)).alias("quantity")
        )
    )

    def with_last_value(df: DataFrame, name: str, value: Column) -> DataFrame:
        return with_running_aggregates(
            df, LEVEL_KEY, ["msg_ts"], time_block_id("msg_ts"), {name: last_of(value)}
        )

    candidate_levels = prefilter_by_keys(
        visible_levels, visible_levels.filter(is_large), LEVEL_KEY
    )
    pulled_at = when(quantity <= NEGLIGIBLE_SHARE * col("last_large"), col("msg_ts"))
    events = materialize(
        with_last_value(candidate_levels, "last_large", when(is_large, quantity))
        .withColumn("pulled_at", pulled_at)
        .filter(is_large | col("pulled_at").isNotNull())
    )
    # Key each wall by the timestamp of the previous pull. The quantity left after a pull may be
    # large enough to start the next wall.
    events = with_last_value(events, "since", col("pulled_at"))
    wall_sizes = events.filter(is_large).select(
        *LEVEL_KEY, coalesce("pulled_at", "since").alias("since"), "msg_ts", quantity
    )
    return (
        events.select(*LEVEL_KEY, "since", "pulled_at")
        .unionByName(wall_sizes, allowMissingColumns=True)
        .groupBy("symbol", "side", "price", "since")
        .agg(
            F.max(quantity).alias("quantity"),
            F.min("msg_ts").alias("shown_at"),
            F.max("pulled_at").alias("pulled_at"),
        )
        .drop("since")
        .dropna()
        .withColumn("lifetime_s", seconds_between("shown_at", "pulled_at"))
    )


def detect_spoofing(
    levels: DataFrame, trades: DataFrame, threshold: float = WHALE_NOTIONAL
) -> DataFrame:
    """Score pulled walls that the last trade price approached but did not cross while active.

    The score increases with the wall's size, the fraction of the distance the price covered and the
    unfilled fraction. `rank` 1 is the day's highest score. Results are candidates for review, not
    proof of spoofing.
    """
    walls = materialize(find_pulled_walls(levels, threshold))
    # Sanitise event times so a fill with an invalid timestamp does not make its wall look unfilled.
    sanitized_trades = trades.withColumn("event_ts", sanitized_event_time())
    trades = materialize(
        sanitized_trades.select("symbol", *TRADE_ORDER, "price", "quantity")
    )

    def distance_bps(market_price_col: str) -> Column:
        diff_bps = BASIS_POINTS * (col(market_price_col) - col("price")) / col("price")
        return when(col("side") == "bid", diff_bps).otherwise(0 - diff_bps)

    start_distance = col("distance_shown_bps")
    end_distance = col("distance_pulled_bps")
    fill_ratio = col("traded_quantity") / col("quantity")
    score = (
        log2(1 + notional() / threshold)
        * (1 - end_distance / start_distance)
        * (1 - fill_ratio)
    )
    candidates = (
        _with_trade_activity(walls, trades)
        .select(
            *walls.columns,
            notional().alias("notional"),
            distance_bps("market_shown").alias("distance_shown_bps"),
            distance_bps("market_pulled").alias("distance_pulled_bps"),
            "traded_quantity",
        )
        .filter(
            (end_distance >= 0)
            & (end_distance < start_distance)
            & (fill_ratio <= NEGLIGIBLE_SHARE)
        )
        .withColumns({"trade_date": utc_date("pulled_at"), "score": score})
    )
    return with_rank(candidates, ["trade_date"], "score", ["pulled_at", *LEVEL_KEY])


def _with_trade_activity(walls: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the last trade price at each wall's start and end, and the volume traded at its price."""
    endpoints = walls.select(
        "symbol",
        "price",
        struct(*walls.columns).alias("wall"),
        posexplode(array("shown_at", "pulled_at")).alias("is_end", "event_ts"),
    )
    fills = trades.withColumn("trade_price", col("price"))
    block = time_block_id("event_ts")
    last_price = {"market": last_of("trade_price")}
    market_prices = asof_join(
        endpoints, fills, ["symbol"], TRADE_ORDER, block, last_price
    )
    wall_fills = prefilter_by_keys(fills, walls, ["symbol", "price"])
    cumulative_volume = asof_join(
        endpoints,
        wall_fills,
        ["symbol", "price"],
        TRADE_ORDER,
        block,
        {"traded": sum_of("quantity")},
    )

    def value_at(is_end: int, name: str) -> Column:
        return F.max(when(col("is_end") == is_end, col(name)))

    return (
        market_prices.unionByName(
            cumulative_volume.fillna(0, ["traded"]), allowMissingColumns=True
        )
        .groupBy("wall")
        .agg(
            value_at(0, "market").alias("market_shown"),
            value_at(1, "market").alias("market_pulled"),
            (value_at(1, "traded") - value_at(0, "traded")).alias("traded_quantity"),
        )
        .select("wall.*", "market_shown", "market_pulled", "traded_quantity")
    )
