"""Simulated market order costs against an order book reconstructed from incremental updates.

Each live level has a validity interval `[since, until)`, from the minute it was set to the minute
of its next update. Intervals are shuffled into blocks of a few minutes and exploded to per-minute
rows only in the task that simulates the block's fills.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    explode_outer,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from wickwork.functions.clock import DAY, MINUTE, units_since_epoch, floor_to, to_micros
from wickwork.functions.measures import BASIS_POINTS
from wickwork.operators.book import LEVEL_KEY, LEVEL_ORDER, SIDES
from wickwork.operators.feeds import notional
from wickwork.sequences.scan import time_block_id, with_position
from wickwork.sinks.folders import materialize
from wickwork.sources.tables import union_all

ORDER_NOTIONALS = (10_000, 100_000, 1_000_000)
# Maps each order side to the book side it executes against.
TAKEN_SIDE = {"BUY": "ask", "SELL": "bid"}

_MINUTES_PER_BLOCK = 16
_PARTS_PER_PERIOD = 16
_SPANS_PER_TASK = 100_000


def fill_costs(levels: DataFrame, orders: Sequence[int] = ORDER_NOTIONALS) -> DataFrame:
    """Simulate a market order for each side and notional at the end of every minute with updates.

    Returns the filled notional, average fill price and slippage from the best price.
    """
    # Spark sorts the updates by these keys. Ordering by book gives the best shuffle compression.
    updates = materialize(
        levels.withColumn("since", units_since_epoch("window_start", MINUTE))
        .groupBy("symbol", "side", "since", "price")
        .agg(max_by("quantity", struct(*LEVEL_ORDER)).alias("quantity"))
    )
    snapshots = _build_book_snapshots(
        _live_intervals(updates), _active_blocks(updates), max(orders)
    )

    price = col("price")
    notional_ahead = col("ahead")
    last_fill = when(
        price.isNotNull(), least(notional(), col("order_notional") - notional_ahead)
    )
    avg_price = try_divide(
        notional_ahead + last_fill, col("quantity_ahead") + last_fill / price
    )
    order_sides = create_map(
        *(lit(name) for pair in TAKEN_SIDE.items() for name in reversed(pair))
    )
    return _last_levels_taken(snapshots, orders).select(
        "symbol",
        _minute_to_timestamp("minute").alias("window_start"),
        order_sides[col("side")].alias("side"),
        "order_notional",
        coalesce(notional_ahead + last_fill, lit(0.0)).alias("filled_notional"),
        avg_price.alias("avg_price"),
        (BASIS_POINTS * F.abs(avg_price / col("best_price") - 1)).alias("slippage_bps"),
    )


def _live_intervals(updates: DataFrame) -> DataFrame:
    """Return validity intervals of levels with positive quantity. `until` is null if open-ended."""
    next_update = lead("since").over(Window.partitionBy(*LEVEL_KEY).orderBy("since"))
    intervals = updates.dropna(subset=[*LEVEL_KEY, "since"]).withColumn(
        "until", next_update
    )
    return materialize(intervals.filter(col("quantity") > 0))


def _active_blocks(updates: DataFrame) -> DataFrame:
    """Collect the `minutes` that have updates for each symbol and block."""
    active_minutes = updates.select("symbol", "since").distinct()
    blocks = active_minutes.groupBy("symbol", _block("since").alias("block"))
    return materialize(blocks.agg(collect_list("since").alias("minutes")))


def _build_book_snapshots(
    intervals: DataFrame, blocks: DataFrame, depth: int
) -> DataFrame:
    """Return the live levels per active `minute`, including all those within `depth` notional.

    Each side of a block starts with a null-price sentinel row. It propagates the block's minutes
    to the levels without a join and acts as a placeholder for empty books.
    """
    block, minute, since, until = map(col, ("block", "minute", "since", "until"))
    block_end = block + _MINUTES_PER_BLOCK
    is_sentinel = col("price").isNull()
    sentinels = blocks.withColumn("side", explode(lit(list(SIDES))))
    boundary_blocks = explode(array_distinct(array(_block("since"), _block("until"))))
    changed_levels = intervals.withColumn("block", boundary_blocks).filter(
        block < coalesce(until, block_end)
    )
    # By default, Spark sizes partitions by shuffle size, which underestimates the exploded books.
    min_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(min_partitions, intervals.count() // _SPANS_PER_TASK)

    block_window = _price_priority_window("block")
    minutes = first("minutes").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_block_notional = when(until - since == _MINUTES_PER_BLOCK, notional())
    return (
        union_all(
            [sentinels, changed_levels, _unchanged_levels(intervals, blocks, depth)]
        )
        .repartition(num_partitions, "block", "side", "symbol")
        .withColumns(
            {"since": greatest(since, block), "until": least(until, block_end)}
        )
        .withColumns(
            {
                "minutes": minutes,
                "ahead": _sum_better_levels(full_block_notional, block_window),
            }
        )
        .filter(is_sentinel | (col("ahead") < depth))
        .withColumn("minute", explode_outer("minutes"))
        .filter(is_sentinel | minute.between(since, until - 1))
        .select("block", "minute", *LEVEL_KEY, "quantity")
    )


def _unchanged_levels(intervals: DataFrame, blocks: DataFrame, depth: int) -> DataFrame:
    """Return each block's levels within `depth` that were set earlier and stay unchanged in it."""
    day_block = time_block_id(_minute_to_timestamp("block"), DAY)
    positions = materialize(
        with_position(blocks.drop("minutes"), ["symbol"], ["block"], day_block)
    )
    block_counts = blocks.groupBy("symbol").agg(count("*").alias("end"))
    start_positions = positions.selectExpr(
        "symbol", "block AS first", "position + 1 AS start"
    )
    stop_positions = positions.selectExpr("symbol", "block AS last", "position AS stop")

    first_block = _block("since")
    last_block = _block("until")
    is_open_ended = col("until").isNull()
    spanning_intervals = materialize(
        intervals.filter(
            is_open_ended | (last_block - first_block > _MINUTES_PER_BLOCK)
        )
        .withColumns({"first": first_block, "last": coalesce(last_block, first_block)})
        .join(start_positions.join(block_counts, "symbol"), ["first", "symbol"])
        .join(stop_positions, ["last", "symbol"])
        .withColumn("stop", when(is_open_ended, col("end")).otherwise(col("stop")))
        .filter(col("start") < col("stop"))
        .select(*LEVEL_KEY, "quantity", "start", "stop")
    )
    reachable = _reachable_levels(spanning_intervals, depth).join(
        positions, ["position", "symbol"]
    )
    return reachable.select("block", *LEVEL_KEY, "quantity")


def _reachable_levels(intervals: DataFrame, depth: int) -> DataFrame:
    """Explode levels to each `position` in `[start, stop)` with less than `depth` notional ahead.

    Exploding every level to every position would be quadratic in the history length, as stale
    levels accumulate far from the market. Instead, intervals are split into successively smaller
    periods, and a level is pruned wherever better levels spanning the period already total `depth`.
    """
    start = col("start")
    stop = col("stop")
    position = col("position")
    max_length = intervals.agg(F.max(stop - start)).first()[0] or 1
    period_sizes = [1]
    while period_sizes[0] * _PARTS_PER_PERIOD <= max_length:
        period_sizes.insert(0, period_sizes[0] * _PARTS_PER_PERIOD)

    reachable = intervals.limit(0)
    for size in period_sizes:
        new_intervals = intervals.filter(
            (stop - start).between(size, size * _PARTS_PER_PERIOD - 1)
        )
        period_starts = sequence(floor_to(start, size), stop - 1, lit(size))
        full_period_notional = when(stop - start == size, notional())
        reachable = (
            new_intervals.union(reachable.select(intervals.columns))
            .withColumn("position", explode(period_starts))
            .withColumn("start", greatest(start, position))
            .withColumn("stop", least(stop, position + size))
            .withColumn(
                "ahead",
                _sum_better_levels(
                    full_period_notional, _price_priority_window("position")
                ),
            )
            .filter(col("ahead") < depth)
        )
    return reachable


def _last_levels_taken(snapshots: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Return each order's last fill level per snapshot, with the notional and quantity ahead."""
    price = col("price")
    notional_ahead = col("ahead")
    order_notional = col("order_notional")
    book = _price_priority_window("minute", "block")
    running_window = book.rowsBetween(Window.unboundedPreceding, 0)
    depth_columns = {
        "ahead": _sum_better_levels(notional(), book),
        "quantity_ahead": _sum_better_levels(notional() / price, book),
        "best_price": first(price, ignorenulls=True).over(running_window),
        "is_worst": lead(price).over(book).isNull(),
    }
    return (
        snapshots.withColumns(depth_columns)
        .withColumn("order_notional", explode(lit(list(orders)).cast("array<long>")))
        .filter(price.isNull() | (notional_ahead < order_notional))
        .filter(
            col("is_worst")
            | (notional_ahead + coalesce(notional(), lit(0.0)) >= order_notional)
        )
    )


def _price_priority_window(*period_cols: str) -> WindowSpec:
    """Return a window per period, side and symbol, ordered best price first after any nulls."""
    return Window.partitionBy(*period_cols, "side", "symbol").orderBy(_price_sort_key())


def _sum_better_levels(value: Column, book: WindowSpec) -> Column:
    """Sum `value` over the levels that precede the current row in price priority."""
    preceding_window = book.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0.0))


def _price_sort_key() -> Column:
    """Return a sort key that orders each side from best price to worst."""
    return when(col("side") == "ask", col("price")).otherwise(-col("price"))


def _block(minute_col: str) -> Column:
    """Round a minute down to the start of its block."""
    return floor_to(col(minute_col), _MINUTES_PER_BLOCK)


def _minute_to_timestamp(minute_col: str) -> Column:
    return timestamp_micros(col(minute_col) * to_micros(MINUTE))
