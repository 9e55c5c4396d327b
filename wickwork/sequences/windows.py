"""Bounded lookback and lookahead operations that use a single shuffle and no range join.

Blocks are bounded by range, not row count, so pre-aggregate rows that share a key and position.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from wickwork.functions.clock import floor_to, to_micros


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_overlapping_blocks(
    df: DataFrame, position: Column, size: int, reach: int
) -> DataFrame:
    """Bin rows into blocks by integer position, copying each block's last `reach` into the next.

    Adds `block` (the block's start) and `is_own` (false for the copies). A window partitioned by
    block then gives each original row an exact lookback of `reach`.
    """
    if reach > size:
        raise ValueError("a block must be at least as long as the reach")
    start = floor_to(position, size)
    blocks = when(
        position + reach >= start + size, array(start, start + size)
    ).otherwise(array(start))
    return df.withColumn("block", explode(blocks)).withColumn(
        "is_own", col("block") == start
    )


def with_overlapping_time_blocks(
    df: DataFrame, time_col: str, size: timedelta, reach: timedelta
) -> DataFrame:
    """Apply `with_overlapping_blocks` to a timestamp column; `block` is in epoch microseconds."""
    return with_overlapping_blocks(
        df, unix_micros(time_col), to_micros(size), to_micros(reach)
    )


def asof_join_with_tolerance(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_col: str,
    tolerances: Mapping[str, timedelta],
) -> DataFrame:
    """As-of join with per-column tolerances. Both sides must be unique on `key` and `time_col`.

    For each `right_df` column in `tolerances`, a left row gets the latest non-null value between
    its timestamp minus the tolerance and its timestamp, both inclusive.
    """
    size = max(tolerances.values())
    time_micros = unix_micros(time_col)
    left_blocks = left_df.withColumns(
        {"block": floor_to(time_micros, to_micros(size)), "_is_row": lit(True)}
    )
    right_blocks = with_overlapping_time_blocks(
        right_df.select(key, time_col, *tolerances), time_col, size, size
    )
    running_window = (
        Window.partitionBy("block", key)
        .orderBy(time_col, asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def forward_fill(name: str) -> Column:
        timestamped = struct(time_micros.alias("at"), col(name).alias("value"))
        return last(when(col(name).isNotNull(), timestamped), ignorenulls=True).over(
            running_window
        )

    def apply_tolerance(name: str) -> Column:
        latest = col(name)
        return when(
            time_micros - latest["at"] <= to_micros(tolerances[name]), latest["value"]
        ).alias(name)

    return (
        left_blocks.unionByName(right_blocks, allowMissingColumns=True)
        .withColumns({name: forward_fill(name) for name in tolerances})
        .filter("_is_row")
        .select(*left_df.columns, *map(apply_tolerance, tolerances))
    )


def aggregate_forward_window(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    measures: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """For each probe row at time t, aggregate the events in [t, t + `duration`).

    Both sides must have `key` and `time_col`. Blocks are `duration` long, so each range covers the
    rest of the probe's block plus the start of the next. Both parts are running aggregates, so the
    cost is linear regardless of how many events a range contains, and sums are never subtracted.
    """
    time_micros = unix_micros(time_col)
    # Copy each event back by `duration` so that probes can see the start of the next block.
    exploded_events = events.select(
        key,
        *measures,
        posexplode(array(time_micros, time_micros - to_micros(duration))).alias(
            "_shifted", "_at"
        )
    )
    combined_df = probes.withColumn("_at", time_micros).unionByName(
        exploded_events, allowMissingColumns=True
    )
    block_window = Window.partitionBy("_block", key)
    from_probe = block_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    before_probe = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_range(name: str) -> Column:
        aggregate, combine = measures[name]
        current_block_agg = aggregate(when(col("_shifted") == 0, col(name))).over(
            from_probe
        )
        next_block_agg = aggregate(when(col("_shifted") == 1, col(name))).over(
            before_probe
        )
        return combine(current_block_agg, next_block_agg)

    return (
        combined_df.withColumn("_block", floor_to(col("_at"), to_micros(duration)))
        .withColumns({name: aggregate_range(name) for name in measures})
        .filter(col("_shifted").isNull())
        .select(*probes.columns, *measures)
    )
