"""Test the operators on small synthetic inputs whose results can be verified by hand."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.comparison import to_dicts, to_sorted_tuples
from tests.market import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    Message,
    timestamp_at,
    depth,
    make_envelope,
    make_dataframe,
    make_kline,
    make_quote,
    records,
    trade,
)
from wickwork.functions.clock import INTERVALS, interval_start
from wickwork.functions.routing import resolve_topic
from wickwork.operators import (
    backtest,
    bars,
    book,
    candles,
    capacity,
    collector,
    feeds,
    history,
    liquidity,
    quality,
    quotes,
    reconcile,
    topics,
    whales,
)
from wickwork.operators.feeds import OHLCV
from wickwork.sources.tables import SCHEMAS


def parse_trades(spark, *messages: Message):
    return feeds.trades(records(spark, "trade", *messages))


def test_routing_uses_first_keyword_matching_as_substring(spark):
    expected = {
        "a@aggTrade": "trade",
        "a@depth@100ms": "depth",
        "a@kline_1m": "kline",
        "a@Trade": "other",
        "depthx@trade": "depth",
        "tradex@kline_1m": "trade",
    }
    streams_df = make_dataframe(spark, "stream string", zip(expected))
    routed_df = streams_df.withColumn("topic", resolve_topic(col("stream")))
    assert dict(to_sorted_tuples(routed_df, "stream", "topic")) == expected


def test_intervals_are_aligned_in_utc(spark):
    month_end_df = make_dataframe(spark, "time timestamp", [(timestamp_at(-1),)])
    starts_df = month_end_df.select(
        *(interval_start("time", name).alias(name) for name in INTERVALS)
    )
    (actual,) = to_dicts(starts_df)
    assert actual["1m"] == datetime(2024, 2, 29, 23, 59)
    assert actual["8h"] == datetime(2024, 2, 29, 16)
    assert actual["3d"] == datetime(2024, 2, 29)
    assert actual["1w"] == datetime(2024, 2, 26)
    assert actual["1M"] == datetime(2024, 2, 1)


@pytest.mark.parametrize(
    "arrangement", ["msg_offset", "msg_offset * -1", "hash(msg_offset)"]
)
def test_open_and_close_follow_trade_time_not_row_order(spark, arrangement):
    messages = [
        trade(5, 3),
        trade(1, 2),
        trade(1, 9),
        trade(59_999, 1),
        trade(59_999, 4, 0.5),
    ]
    topic_df = records(spark, "trade", *messages, trade(MINUTE, 7)).orderBy(
        expr(arrangement)
    )
    assert to_sorted_tuples(
        candles.minute_candles(feeds.trades(topic_df)), "window_start", *OHLCV
    ) == [
        (timestamp_at(0), 2, 9, 1, 4, 4.5),
        (timestamp_at(MINUTE), 7, 7, 7, 7, 1),
    ]


def test_rollup_counts_each_trade_once_per_interval(spark):
    messages = [trade(step * 7 * HOUR + step, 1 + step % 5) for step in range(-60, 60)]
    rollup_df = candles.roll_up(candles.minute_candles(parse_trades(spark, *messages)))
    totals_df = rollup_df.groupBy("interval_name").agg(
        F.sum("trades_count").alias("trades")
    )
    assert dict(
        to_sorted_tuples(totals_df, "interval_name", "trades")
    ) == dict.fromkeys(INTERVALS, 120)


def test_only_gaps_up_to_sixty_minutes_are_forward_filled(spark):
    messages = [
        trade(minute * MINUTE, price) for price, minute in enumerate((-30, 31, 93), 1)
    ]
    filled_df = candles.fill_gaps(
        candles.minute_candles(parse_trades(spark, *messages))
    ).filter("is_filled")
    assert to_sorted_tuples(filled_df, "window_start", "close", "volume") == [
        (timestamp_at(minute * MINUTE), 1, 0) for minute in range(-29, 31)
    ]


def test_rolling_ticker_window_is_exactly_one_day(spark):
    messages = [trade(0, 1), trade(DAY - 1, 2), trade(DAY, 4)]
    ticker_df = candles.rolling_ticker(
        candles.minute_candles(parse_trades(spark, *messages))
    )
    assert to_sorted_tuples(
        ticker_df, "as_of", "open", "trades_count", "change_pct"
    ) == [
        (timestamp_at(MINUTE), 1, 1, 0),
        (timestamp_at(DAY), 1, 2, 100),
        (timestamp_at(DAY + MINUTE), 2, 2, 100),
    ]


def test_oversized_trade_skips_bar_numbers(spark):
    messages = [
        trade(ms, 1, notional) for ms, notional in enumerate([60.9, 39.9, 350, 1])
    ]
    bars_df = bars.notional_bars(parse_trades(spark, *messages), bar_worth=100)
    assert to_sorted_tuples(bars_df, "bar_no", "trades_count") == [(0, 3), (4, 1)]


def test_reconciliation_reports_status_and_mismatched_columns(spark):
    trades_df = parse_trades(spark, trade(0, 1), trade(MINUTE, 1), trade(2 * MINUTE, 1))
    klines = [
        make_kline(0, [9, 9, 9, 9, 9]),
        make_kline(0, [1, 1, 1, 1 + 1e-10, 1], sent=HOUR),
        make_kline(MINUTE, [1, 2, 1, 1, "n/a"]),
        make_kline(2 * MINUTE, [1] * 5, closed=False),
        make_kline(3 * MINUTE, [1] * 5),
    ]
    exchange_df = reconcile.exchange_minutes(
        feeds.closed_klines(records(spark, "kline", *klines))
    )
    reconciled_df = reconcile.reconcile_candles(
        candles.minute_candles(trades_df), exchange_df
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            reconciled_df, "window_start", "status", "differing"
        )
    ] == [
        ("match", None),
        ("mismatch", "high,volume"),
        ("only_computed", None),
        ("only_exchange", None),
    ]


def test_reconciliation_distinguishes_retries_from_missed_trades(spark):
    retried_trade = trade(0, 1)
    trades_df = parse_trades(spark, retried_trade, retried_trade, trade(DAY, 1))
    klines_df = records(
        spark, "kline", make_kline(0, [1] * 5), make_kline(DAY, [1, 1, 1, 1, 2])
    )
    exchange_df = reconcile.exchange_minutes(feeds.closed_klines(klines_df))
    causes = to_sorted_tuples(
        reconcile.daily_reconciliation_summary(trades_df, exchange_df),
        "trade_date",
        "cause",
    )
    assert [cause for _, cause in causes] == ["retries", "missed_trades"]


def test_closed_klines_default_missing_fields_but_not_unparseable_ones(spark):
    payloads = [{"k": {"x": True, "o": None}}, {"k": {"x": "true"}}, {"k": {}}, None]
    messages = [make_envelope(0, "kline_1m", payload) for payload in payloads]
    klines_df = feeds.closed_kline_rows(records(spark, "kline", *messages))
    actual = to_sorted_tuples(
        klines_df, "window_start", "symbol", "open", "close", "trades"
    )
    assert actual == [(datetime(1970, 1, 1), "", None, 0, 0)]


def test_feed_filter_handles_json_unicode_escapes(spark):
    escaped_payload = make_quote(0, 1, 2).value.replace(
        b"bookTicker", b"book\\u0054icker"
    )
    other_feed_message = make_envelope(
        0, "ticker", {"note": "bookTicker", "b": "1", "a": "2"}
    )
    quotes_df = feeds.quotes(
        records(spark, "other", Message(escaped_payload), other_feed_message)
    )
    assert to_sorted_tuples(quotes_df, "msg_offset") == [(0,)]


def test_best_price_persists_across_depth_updates(spark):
    updates = [
        depth(0, [(9, 1), (10, 2)], [(12, 1)]),
        depth(40 * DAY, [(8, 5)]),
        depth(41 * DAY, [("10.0", 0)], [(12, 3), (12, 0)]),
    ]
    top_of_book_df = book.top_of_book(feeds.levels(records(spark, "depth", *updates)))
    columns = ("window_start", "best_bid", "best_bid_qty", "best_ask", "bid_levels")
    assert to_sorted_tuples(top_of_book_df, *columns) == [
        (timestamp_at(0), 10, 2, 12, 2),
        (timestamp_at(40 * DAY), 10, 2, 12, 3),
        (timestamp_at(41 * DAY), 9, 1, None, 2),
    ]


def test_prevailing_quote_expires_after_sixty_seconds(spark):
    quotes_df = feeds.quotes(
        records(
            spark,
            "other",
            make_quote(0, 1, 2),
            make_quote(0, 99, 101),
            make_quote(1, 3, 2),
        )
    )
    trades_df = parse_trades(
        spark, *(trade(ms, 101) for ms in (-1, 0, MINUTE, MINUTE + 1))
    )
    joined_df = quotes.with_prevailing_quote(trades_df, quotes_df)
    spreads = [
        spread
        for _, spread in to_sorted_tuples(joined_df, "event_ts", "effective_spread_bps")
    ]
    assert spreads == [None, 200, 200, None]


def test_quote_is_time_weighted_in_each_minute_it_is_active(spark):
    quotes_df = feeds.quotes(
        records(
            spark, "other", make_quote(30 * SECOND, 1, 1), make_quote(50 * SECOND, 4, 4)
        )
    )
    actual = to_sorted_tuples(
        quotes.time_weighted_spread(quotes_df), "window_start", "covered_s", "avg_mid"
    )
    assert actual == [(timestamp_at(0), 30, 2), (timestamp_at(MINUTE), 50, 4)]


def test_sweep_spans_midnight_and_ends_on_gap_or_side_change(spark):
    sweep_trades = [trade(ms, 10, 4) for ms in (-100, 0, 100)]
    unknown_side = trade(50, 10, 4, maker=None)
    after_gap = trade(201, 10, 99)
    opposite_side = trade(202, 10, 99, maker=True)
    sweeps_df = whales.detect_sweeps(
        parse_trades(spark, *sweep_trades, unknown_side, after_gap, opposite_side),
        threshold=100,
    )
    assert to_sorted_tuples(
        sweeps_df, "start_ts", "end_ts", "trades_count", "notional"
    ) == [(timestamp_at(-100), timestamp_at(100), 3, 120)]


def test_rate_report_window_resets_at_triggering_frame(spark):
    runs_df = make_dataframe(
        spark, SCHEMAS["collector_runs"], [(1, "a", [], timestamp_at(0), None)]
    )
    times_ms = (-5, 999, 1_500, 1_500, 2_499, 2_500, 2_600)
    frames = [
        (frame_id, 1, timestamp_at(ms), None) for frame_id, ms in enumerate(times_ms)
    ]
    reports_df = collector.rate_reports(
        runs_df, make_dataframe(spark, SCHEMAS["socket_frames"], frames)
    )
    actual = to_sorted_tuples(
        reports_df, "frame_id", "messages", "rate", "total_messages"
    )
    assert actual == [(2, 3, 2, 3), (5, 3, 3, 6)]


def test_run_overlap_ends_at_earliest_end_time(spark):
    runs = [
        (1, "AAA", ["trade", "depth"], timestamp_at(0), None),
        (2, "aaa", ["trade", "trade"], timestamp_at(SECOND), timestamp_at(9 * SECOND)),
        (3, "AAA", ["depth"], timestamp_at(4 * SECOND), timestamp_at(9 * SECOND)),
        (4, "BBB", ["trade"], timestamp_at(SECOND), timestamp_at(9 * SECOND)),
    ]
    last_frame_df = make_dataframe(
        spark, SCHEMAS["socket_frames"], [(1, 1, timestamp_at(4 * SECOND), None)]
    )
    overlaps_df = collector.overlapping_runs(
        make_dataframe(spark, SCHEMAS["collector_runs"], runs), last_frame_df
    )
    assert to_sorted_tuples(overlaps_df, "run_id", "stream", "overlap_s") == [
        (2, "aaa@trade", 3)
    ]


def test_collector_clock_is_behind_when_most_trade_timestamps_are_ahead(spark):
    skewed_trades = [
        trade(500, 1, symbol="SLOW", sent=sent_ms) for sent_ms in (100, 200, 600)
    ]
    trades_with_outlier = [trade(DAY, 1, sent=0), trade(0, 1)]
    topic_df = records(spark, "trade", *skewed_trades, *trades_with_outlier)
    skew_df = quality.clock_skew(feeds.trades(topic_df, feeds.COLLECTOR_TS_FIELD))
    actual = to_sorted_tuples(skew_df, "symbol", "max_lead_ms", "is_behind")
    assert actual == [("AAA", DAY, False), ("SLOW", 400, True)]


def test_minutes_are_missing_only_when_other_symbols_have_data(spark):
    minutes_by_symbol = {
        "AAA": (-2, 0, 1, 900),
        "BBB": (-2, -1, 900),
        "LATE": (900,),
        "GONE": (-2, -1),
    }
    rows = [
        (symbol, timestamp_at(n * MINUTE))
        for symbol, minutes in minutes_by_symbol.items()
        for n in minutes
    ]
    gaps_df = history.missing_ranges(
        make_dataframe(spark, "symbol string, window_start timestamp", rows)
    )
    assert to_sorted_tuples(
        gaps_df, "symbol", "after_ts", "before_ts", "missing_minutes"
    ) == [
        ("AAA", timestamp_at(-2 * MINUTE), timestamp_at(0), 1),
        ("BBB", timestamp_at(-MINUTE), timestamp_at(900 * MINUTE), 2),
        ("GONE", timestamp_at(-MINUTE), None, 3),
    ]


def test_consumer_lag_reports_each_status(spark):
    group_offsets = {
        "ahead": 13,
        "behind": 10,
        "caught_up": 12,
        "data_lost": 9,
        "expired": None,
    }
    rows = [
        (n, group, "trade", 0, group_offsets[group], timestamp_at(0))
        for n, group in enumerate(group_offsets)
    ]
    stale_commit = (8, "behind", "trade", 0, 12, timestamp_at(-1))
    orphan_commit = (9, "no_records", "gone", 0, 1, timestamp_at(0))
    commits_df = make_dataframe(
        spark, SCHEMAS["group_commits"], [*rows, stale_commit, orphan_commit]
    )
    topic_df = records(spark, "trade", *[Message(None)] * 12).filter("msg_offset >= 10")
    actual = to_sorted_tuples(
        topics.consumer_lag(commits_df, topic_df), "group_name", "status"
    )
    assert actual == [(name, name) for name in (*group_offsets, "no_records")]


def test_backlog_counts_records_not_offsets(spark):
    time_by_offset = {5: 0, 9: 30, 70_000: 20, 70_001: 40}
    rows = [
        (None, b"xy", "trade", 0, offset, timestamp_at(ms), 0)
        for offset, ms in time_by_offset.items()
    ]
    group_offsets = {"done": 70_002, "expired": None, "midway": 6}
    commits = [
        (n, group, "trade", 0, group_offsets[group], timestamp_at(0))
        for n, group in enumerate(group_offsets)
    ]
    backlog_df = capacity.backlog(
        make_dataframe(spark, SCHEMAS["group_commits"], commits),
        make_dataframe(spark, SCHEMAS["trade_topic"], rows),
    )
    assert to_sorted_tuples(
        backlog_df, "group_name", "unread_records", "unread_bytes", "expires_at"
    ) == [
        ("done", 0, 0, None),
        ("expired", 4, 8, timestamp_at(7 * DAY)),
        ("midway", 3, 6, timestamp_at(7 * DAY + 20)),
    ]
    assert to_sorted_tuples(backlog_df.filter("is_expired"), "group_name") == [
        ("expired",)
    ]


def test_backlog_drains_when_idle_and_unused_capacity_does_not_carry_over(spark):
    arrivals_by_minute = {0: 7, 2: 5, 60: 3, 61: 1}
    messages = [
        Message(None, n * MINUTE)
        for n, count in arrivals_by_minute.items()
        for _ in range(count)
    ]
    simulation_df = capacity.simulate_batch_caps(
        records(spark, "trade", *messages), caps=[2, 7]
    )
    columns = ("intake_cap", "batches_behind", "max_backlog", "max_delay_batches")
    assert to_sorted_tuples(simulation_df, *columns) == [(2, 3, 6, 3), (7, 0, 0, 0)]


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        b"": "empty",
        b"[1]": "malformed",
        b'{"symbol": 5}': "no_symbol",
        b'{"symbol": "A", "data": {}}': "no_data",
        trade(0, 0).value: "bad_fields",
        trade(0, 1).value: None,
    }
    topic_df = records(spark, "trade", *map(Message, expected))
    validated_df = quality.with_rejection_reason(topic_df, "trade")
    assert dict(to_sorted_tuples(validated_df, "msg_value", "reason")) == expected


def test_restatements_include_reverted_changes(spark):
    highs = {1: 2, 2: 2, 3: 5, 4: 2}
    closed_klines = [
        make_kline(0, [1, high, 1, 2, 9], sent=minute * MINUTE)
        for minute, high in highs.items()
    ]
    topic_df = records(
        spark,
        "kline",
        *closed_klines,
        closed_klines[2],
        make_kline(0, [1, 7, 1, 2, 9], closed=False),
    )
    restatements_df = reconcile.restatements(feeds.closed_klines(topic_df))
    assert to_sorted_tuples(
        restatements_df, "restated_at", "changed", "old_high", "high", "old_low", "low"
    ) == [
        (timestamp_at(3 * MINUTE), "high", 2, 5, 1, 1),
        (timestamp_at(4 * MINUTE), "high", 5, 2, 1, 1),
    ]


def test_run_overlap_reports_both_run_ids(spark):
    run_intervals = {1: (0, 60), 2: (10, 20), 3: (50, 70), 4: (70, 80)}
    runs = [
        (n, "aaa", ["trade"], timestamp_at(start * SECOND), timestamp_at(end * SECOND))
        for n, (start, end) in run_intervals.items()
    ]
    overlaps_df = collector.overlapping_runs(
        make_dataframe(spark, SCHEMAS["collector_runs"], runs),
        make_dataframe(spark, SCHEMAS["socket_frames"], []),
    )
    assert to_sorted_tuples(overlaps_df, "run_id", "earlier_run_id", "overlap_s") == [
        (2, 1, 10),
        (3, 1, 10),
    ]


def test_key_partition_change_flags_overlap_with_previous_partition(spark):
    times_by_partition = {0: (0, 10), 2: (5, 20), 1: (21, 30)}
    messages = [
        Message(None, ms, b"AAA", partition)
        for partition, times in times_by_partition.items()
        for ms in times
    ]
    changes_df = topics.key_partition_changes(
        records(spark, "trade", *messages, Message(None, 0, b"BBB"))
    )
    assert to_sorted_tuples(
        changes_df, "symbol", "move_no", "partition_id", "is_overlap"
    ) == [
        ("AAA", 1, 0, False),
        ("AAA", 2, 2, True),
        ("AAA", 3, 1, False),
    ]


def test_stale_book_levels_are_reported_as_better_than_quoted(spark):
    updates = [
        depth(n * MINUTE, [(bid, 1)], [(11, 1)]) for n, bid in enumerate((9, 10, 12))
    ]
    top_of_book_df = book.top_of_book(feeds.levels(records(spark, "depth", *updates)))
    quote_topic_df = records(
        spark, "other", *(make_quote(minute * MINUTE, 9, 11) for minute in range(4))
    )
    agreement_df = book.quote_agreement(top_of_book_df, feeds.quotes(quote_topic_df))
    columns = ("minutes", "agreeing", "better_than_quoted", "crossed")
    assert to_sorted_tuples(agreement_df, *columns) == [(3, 1, 2, 1)]


def test_order_walks_book_to_old_deep_levels_after_liquidity_is_removed(spark):
    initial_update = depth(0, asks=[(10, 5), (20, 100), (40, 1)])
    noop_updates = [depth(minute * MINUTE, bids=[(1, 0)]) for minute in range(1, 40)]
    topic_df = records(
        spark,
        "depth",
        initial_update,
        *noop_updates,
        depth(40 * MINUTE, asks=[(20, 0)]),
    )
    costs_df = liquidity.fill_costs(feeds.levels(topic_df), orders=[150])
    assert to_sorted_tuples(
        costs_df, "side", "filled_notional", "avg_price", "slippage_bps"
    ) == [
        ("BUY", 90, 15, 5_000),
        *[("BUY", 150, 15, 5_000)] * 40,
        *[("SELL", 0, None, None)] * 41,
    ]


def test_backtest_trades_at_next_open_after_signal_across_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(backtest, "_CANDLES_PER_BLOCK", 4)
    prices = [10.0, 20.0, 40.0, 20.0, 10.0, 5.0, 5.0, 5.0]
    rows = [
        ("AAA", timestamp_at(n * DAY), price, price) for n, price in enumerate(prices)
    ]
    candles_df = make_dataframe(
        spark, "symbol string, window_start timestamp, open double, close double", rows
    )
    training_end = timestamp_at(4 * DAY).replace(tzinfo=timezone.utc)
    result_df = backtest.crossover_backtest(
        candles_df, training_end, [1], [2], fee=0.01
    )
    (actual,) = to_sorted_tuples(
        result_df, "train_return", "test_return", "position_changes"
    )
    assert actual == pytest.approx((-0.5 - 0.5 - 0.01, 0.5 - 0.02 - 0.01, 3))
