"""Block-wise running aggregates and as-of joins over each key's full history.

Each key's rows are split into ordered blocks, and each block is reduced to one row of partial
aggregates. A prefix scan of these partials per key then gives the initial state of each block.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    floor,
    last,
    lit,
    log1p,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wickwork.functions.clock import MINUTE, floor_time, floor_to
from wickwork.operators.skew import prefilter_by_keys
from wickwork.sinks.folders import materialize

MAX_BLOCK_ROWS = 100_000

# Above this many range partitions, shuffle overhead outweighs the benefit of smaller partitions.
_MAX_RANGES = 20_000


class RunningAggregate(NamedTuple):
    """An input column, its per-block aggregate (given the sort key) and its window aggregate."""

    value: Column | str
    over_block: Callable[[Column, Column], Column]
    running: Callable[[Column], Column]


def sum_of(value: Column | str) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate(value, lambda column, _: F.sum(column), F.sum)


def max_of(value: Column | str) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, lambda column, _: F.max(column), F.max)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, lambda column, _: F.min(column), F.min)


def last_of(value: Column | str) -> RunningAggregate:
    """Define a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        lambda column: last(column, ignorenulls=True),
    )


def time_block_id(timestamp: Column | str, interval: timedelta = 10 * MINUTE) -> Column:
    """Return a block ID for rows ordered by timestamp."""
    return floor_time(timestamp, interval)


def numeric_block_id(column: Column) -> Column:
    """Return a block ID for rows ordered by an integer column, such as an offset."""
    return floor_to(column, 2**16)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggs: Mapping[str, RunningAggregate],
    inclusive: bool = False,
    may_crowd: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, or null if there are none.

    Set `inclusive` to include the current row. `block` must be non-decreasing when sorted by
    `order`. The input is read twice, so materialize it if it is expensive to compute.

    Set `may_crowd` when block size is unbounded, as with raw messages in a time interval. The
    input is then materialized here, and skewed blocks are split further.
    """
    if may_crowd:
        bucketed = _split_skewed_blocks(
            materialize(rows).withColumn("_block", block), keys, order
        )
    else:
        bucketed = rows.withColumn("_block", block)
    inputs = bucketed.withColumns(_values(aggs))
    block_keys = ["_block", *keys]

    def build_running_cols(window: Window, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: agg.running(col(name)).over(frame) for name, agg in aggs.items()}

    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    block_prefixes = (
        inputs.groupBy(*block_keys)
        .agg(
            *(
                agg.over_block(col(name), sort_key).alias(name)
                for name, agg in aggs.items()
            )
        )
        .withColumns(
            build_running_cols(Window.partitionBy(*keys).orderBy("_block"), -1)
        )
    )
    # Prepend the aggregate of all earlier blocks as a seed row to avoid a join.
    block_window = Window.partitionBy(*block_keys).orderBy(
        asc_nulls_first("_is_row"), *order
    )
    return (
        inputs.withColumn("_is_row", lit(True))
        .unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(build_running_cols(block_window, 0 if inclusive else -1))
        .filter("_is_row")
        .drop("_is_row", "_block")
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggs: Mapping[str, RunningAggregate] | None = None,
    may_crowd: bool = False,
) -> DataFrame:
    """Add `position`, the zero-based row number per key, and any `aggs` over preceding rows."""
    aggs = {"position": sum_of(lit(1)), **(aggs or {})}
    result = with_running_aggregates(
        rows, keys, order, block, aggs, may_crowd=may_crowd
    )
    return result.withColumn("position", coalesce("position", lit(0)))


def with_rank(
    rows: DataFrame, keys: Sequence[str], score: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a one-based `rank` per key, ordered by descending `score`, which must be non-negative."""
    negated = rows.withColumn("_falling", -col(score))
    score_bucket = floor(-1000 * log1p(score))
    indexed = with_position(
        negated, keys, ["_falling", *tiebreakers], score_bucket, may_crowd=True
    )
    return indexed.withColumn("rank", col("position") + 1).drop("_falling", "position")


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    aggs: Mapping[str, RunningAggregate],
    may_crowd: bool = True,
) -> DataFrame:
    """As-of join each probe row to aggregates over the same key's events at or before it.

    Both sides must have the join keys and the first `order` column. The remaining `order` columns
    break ties between events. With `may_crowd` (see `with_running_aggregates`), each side is read
    only once.
    """
    values = events.withColumns(_values(aggs)).select(*keys, *order, *aggs)
    unioned = probes.withColumn("_is_probe", lit(True)).unionByName(
        values, allowMissingColumns=True
    )
    value_aggs = {name: agg._replace(value=name) for name, agg in aggs.items()}
    events_first = [order[0], "_is_probe", *order[1:]]
    result = with_running_aggregates(
        unioned, keys, events_first, block, value_aggs, may_crowd=may_crowd
    )
    return result.filter("_is_probe").select(*probes.columns, *aggs)


def _values(aggs: Mapping[str, RunningAggregate]) -> dict[str, Column]:
    return {
        name: col(agg.value) if isinstance(agg.value, str) else agg.value
        for name, agg in aggs.items()
    }


def _split_skewed_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition blocks larger than `MAX_BLOCK_ROWS` into evenly sized sub-blocks.

    Range boundaries are sampled, so rows are materialized with their range IDs to keep the
    assignment stable downstream.
    """
    block_keys = ["_block", *keys]
    oversized = rows.groupBy(*block_keys).count().filter(col("count") > MAX_BLOCK_ROWS)
    skewed_row_count = oversized.agg(F.sum("count")).first()[0]
    if not skewed_row_count:
        return rows

    blocks = materialize(oversized)
    num_ranges = min(ceil(2 * skewed_row_count / MAX_BLOCK_ROWS), _MAX_RANGES)
    # The hash spreads rows that tie on `order` across ranges; their order is undefined anyway.
    skewed = materialize(
        prefilter_by_keys(rows, blocks, block_keys)
        .repartitionByRange(num_ranges, *block_keys, *order, xxhash64(*rows.columns))
        .withColumn("_range", spark_partition_id())
    )
    unskewed = prefilter_by_keys(rows, blocks, block_keys, keep=False).withColumn(
        "_range", lit(0)
    )
    result = skewed.unionByName(unskewed).withColumn(
        "_block", struct("_block", "_range")
    )
    return result.drop("_range")
