"""Compare fill costs with a reference order book replay, using synthetic updates."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from wickwork.operators import liquidity

ORDER_SIZES = (50, 400, 3000)
SCHEMA = "symbol string, minute long, msg_offset long, side string, price double, quantity double"


def make_levels(spark, updates: list[tuple]):
    timestamp_col = timestamp_seconds(col("minute") * 60)
    return spark.createDataFrame(updates, SCHEMA).withColumns(
        {
            "window_start": timestamp_col,
            "msg_ts": timestamp_col,
            "partition_id": lit(0),
            "entry_no": lit(0),
        }
    )


def collect_costs(spark, updates: list[tuple]) -> dict[tuple, tuple]:
    costs_df = liquidity.fill_costs(make_levels(spark, updates), ORDER_SIZES)
    rows = costs_df.withColumn(
        "window_start", unix_seconds("window_start") / 60
    ).collect()
    costs_by_key = {row[:4]: row[4:] for row in rows}
    assert len(costs_by_key) == len(rows)
    return costs_by_key


def simulate_fill(levels: list[tuple], order: int) -> tuple:
    filled_notional = filled_qty = 0.0
    for price, quantity in levels:
        notional = min(price * quantity, order - filled_notional)
        filled_notional = filled_notional + notional
        filled_qty = filled_qty + notional / price
    if not levels:
        return 0.0, None, None
    return (
        filled_notional,
        filled_notional / filled_qty,
        10_000 * abs(filled_notional / filled_qty / levels[0][0] - 1),
    )


def reference_fills(updates: list[tuple]) -> dict[tuple, tuple]:
    books, fills = defaultdict(dict), {}
    for symbol, minute, _, updated_side, price, quantity in updates:
        books[symbol, updated_side][price] = quantity
        for side, book_side in liquidity.TAKEN_SIDE.items():
            active_levels = (
                level for level in books[symbol, book_side].items() if level[1]
            )
            levels = sorted(active_levels, reverse=side == "SELL")
            fills |= {
                (symbol, minute, side, order): simulate_fill(levels, order)
                for order in ORDER_SIZES
            }
    return fills


def test_fill_costs_match_replay_with_bursts_gaps_and_stale_levels(spark):
    rng, minute, updates = random.Random(0), -500, []
    for offset in range(4000):
        minute += rng.choice([0, 0, 0, 1, 1, 2, 15, 16, 17, 100])
        symbol = rng.choice(["AAA", "AAA", "AAA", "BBB"])
        side = rng.choice(["bid", "ask"])
        distance_from_mid = min(int(rng.expovariate(1 / 6)), 90)
        price = 100.0 + (distance_from_mid if side == "ask" else -distance_from_mid)
        updates.append(
            (symbol, minute, offset, side, price, rng.choice([0.0, 0.0, 1.0, 9.0]))
        )
    assert collect_costs(spark, updates) == reference_fills(updates)


def test_updates_are_deduplicated_and_null_time_or_symbol_yields_no_fill(spark):
    valid_updates = [("AAA", 3, 0, "ask", 10.0, 2.0), ("AAA", 90, 1, "ask", 11.0, 0.0)]
    null_key_updates = [
        ("AAA", None, 2, "ask", 5.0, 7.0),
        (None, 3, 3, "bid", 5.0, 7.0),
    ]
    unfilled = dict.fromkeys(reference_fills(null_key_updates), (0.0, None, None))
    assert (
        collect_costs(spark, 2 * (valid_updates + null_key_updates))
        == reference_fills(valid_updates) | unfilled
    )
    assert collect_costs(spark, []) == {}


def test_explode_follows_last_shuffle_and_partition_count_scales_with_data(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(liquidity, "_SPANS_PER_TASK", 2)
    updates = [("AAA", n, n, "ask", 10.0 + n, 1.0) for n in range(14)]
    liquidity.fill_costs(make_levels(spark, updates)).explain()
    post_shuffle_plan, last_shuffle, _ = re.split(
        "Exchange (.*)", capsys.readouterr().out, maxsplit=1
    )
    assert "Join" not in post_shuffle_plan and "explode(minutes" in post_shuffle_plan
    assert re.match(r"hashpartitioning\(block\S+ side\S+ symbol\S+ 7\)", last_shuffle)
