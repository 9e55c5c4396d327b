"""Test sketch estimates against exact results, on enough synthetic data to trigger compression."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    pmod,
    randn,
    timestamp_millis,
    when,
    xxhash64,
)

from tests.brute_force import assert_rank_within_tolerance
from tests.comparison import to_dicts, to_sorted_tuples
from tests.market import (
    DAY,
    HOUR,
    ORIGIN_MS,
    Message,
    timestamp_at,
    depth,
    records,
    trade,
)
from wickwork.operators import feeds, sketches

NUM_ROWS = 120_000


@pytest.fixture(scope="module")
def trades(spark):
    """Generate trades for one liquid symbol (heavy-tailed sizes, a few recurring) and two illiquid ones."""
    bucket = pmod(xxhash64("id"), lit(1_000))
    recurring_size = (
        when(bucket < 100, 0.5).when(bucket < 121, 7.0).when(bucket < 130, 9.0)
    )
    liquid_df = spark.range(NUM_ROWS, numPartitions=7).select(
        lit("BUSY").alias("symbol"),
        lit(2.0).alias("price"),
        coalesce(recurring_size, exp(3 * randn(1))).alias("quantity"),
    )
    invalid_messages = [trade(0, 0), Message(b"")]
    messages = [
        trade(0, 3, 4, "ONE"),
        *[trade(0, 1, "1.0", "THIN")] * 99,
        *invalid_messages,
    ]
    return liquid_df.union(
        feeds.trades(records(spark, "trade", *messages)).select(*liquid_df.columns)
    )


def test_size_percentiles(trades):
    trades_pdf = trades.toPandas()
    estimates = to_dicts(sketches.size_percentiles(trades))
    assert {row["symbol"] for row in estimates} == {"BUSY", "ONE", "THIN"}
    for row in estimates:
        symbol_pdf = trades_pdf[trades_pdf["symbol"] == row["symbol"]]
        notionals = symbol_pdf["price"] * symbol_pdf["quantity"]
        assert (row["trades_count"], row["max_notional"]) == (
            len(notionals),
            notionals.max(),
        )
        for column, quantile in {
            "p50": 0.5,
            "p90": 0.9,
            "p99": 0.99,
            "p999": 0.999,
        }.items():
            assert_rank_within_tolerance(row[column], notionals, quantile, 0.0005)


def test_frequent_sizes(trades):
    exact_counts = Counter(trades.where("symbol = 'BUSY'").toPandas()["quantity"])
    result_df = sketches.frequent_sizes(trades)
    assert to_sorted_tuples(
        result_df, "symbol", "quantity", "symbol_trades", "estimated_trades"
    ) == [
        (
            "BUSY",
            size,
            NUM_ROWS,
            pytest.approx(exact_counts[size], abs=0.005 * NUM_ROWS),
        )
        for size in (0.5, 7.0)
    ]


def test_latency_percentiles(spark):
    sent_ms = ORIGIN_MS + col("id") % (2 * HOUR // 100) * 100
    ticks_df = spark.range(NUM_ROWS, numPartitions=7).select(
        timestamp_millis(sent_ms).alias("msg_ts"),
        timestamp_millis(sent_ms - 3).alias("collector_ts"),
        timestamp_millis(sent_ms - exp(4 + 2 * randn(2)).cast("long")).alias(
            "event_ts"
        ),
    )
    null_event_ts_df = ticks_df.limit(5).withColumn(
        "event_ts", lit(None).cast("timestamp")
    )
    estimates = to_dicts(sketches.latency_percentiles(ticks_df.union(null_event_ts_df)))
    ticks = to_dicts(ticks_df)
    assert len(estimates) == 4
    for row in estimates:
        start_col, end_col = ("event_ts", "collector_ts")
        if row["hop"] == "collector_to_producer":
            start_col, end_col = ("collector_ts", "msg_ts")
        window_ticks = (
            tick for tick in ticks if tick["msg_ts"].hour == row["window_start"].hour
        )
        latencies_ms = np.array(
            [
                round((t[end_col] - t[start_col]).total_seconds() * 1000)
                for t in window_ticks
            ]
        )
        assert (row["messages"], row["negative"]) == (
            len(latencies_ms),
            (latencies_ms < 0).sum(),
        )
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert_rank_within_tolerance(row[column], latencies_ms, quantile, 0.002)


def test_weekly_distinct_levels_are_deduplicated_across_days(spark):
    friday, saturday, monday = 0, DAY, 3 * DAY
    updates_df = records(
        spark,
        "depth",
        depth(friday, [(price, 1) for price in range(1, 20_001)]),
        depth(saturday, [(f"{price}.0", 0) for price in range(10_001, 30_001)]),
        depth(monday, [(1, 1), (1, 2), (0, 1), ("n/a", 1)], [(1, 1)]),
    )
    result_df = sketches.distinct_levels(feeds.levels(updates_df))
    columns = ("interval_name", "window_start", "level_changes", "distinct_levels")
    assert to_sorted_tuples(result_df, *columns) == [
        ("1d", timestamp_at(friday), 20_000, pytest.approx(20_000, rel=0.05)),
        ("1d", timestamp_at(saturday), 20_000, pytest.approx(20_000, rel=0.05)),
        ("1d", timestamp_at(monday), 3, 2),
        ("1w", timestamp_at(-4 * DAY), 40_000, pytest.approx(30_000, rel=0.05)),
        ("1w", timestamp_at(monday), 3, 2),
    ]
