"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from wickwork.plans import book, candles, collector, feeds, history, topics, trading


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query, condition: str = "true") -> str:
        query(spark, data_dir).filter(condition).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_candles_parse_json_once_and_partially_aggregate_before_shuffle(plan):
    plan_text = plan(candles.candles_1m, "symbol = 'AAA'")
    assert plan_text.count("from_json(StructField(_end_of_document") == 1
    assert "partial_min_by" in plan_text
    assert (
        "ReadSchema: struct<msg_value:binary,partition_id:bigint,msg_offset:bigint>"
        in plan_text
    )
    assert not any(
        "Python" in name or "Arrow" in name for name in extract_operators(plan_text)
    )


def test_other_feeds_are_filtered_out_before_parsing(plan):
    plan_text = plan(feeds.feed_liquidations)
    assert plan_text.index("Contains(cast(msg_value") < plan_text.index("from_json")


def test_consumer_lag_prunes_message_value_column(plan):
    assert "msg_value" not in plan(topics.consumer_lag)


def test_symbol_filter_is_pushed_down_to_history_scan(plan):
    assert "EqualTo(symbol,AAA)" in plan(history.warehouse_rollup, "symbol = 'AAA'")


def test_samples_are_limited_before_shuffle(plan):
    operators = extract_operators(plan(collector.run_first_samples))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "query", [history.ema_macd, trading.whale_price_impact, topics.consumer_lag_history]
)
def test_order_dependent_queries_avoid_cross_joins_and_single_partition(plan, query):
    plan_text = plan(query)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_text)
    )
    assert "SinglePartition" not in plan_text


def test_topic_peek_pushes_offset_filter_down_to_value_scans(plan):
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*msg_value", plan(topics.topic_peek)
    )
    assert len(scans) == 4 and all(
        "LessThanOrEqual(msg_offset" in scan for scan in scans
    )


def test_trade_quote_join_scans_each_input_once_without_materializing(
    spark, data_dir, capsys
):
    joined_df = book.trades_with_quotes(spark, data_dir)
    assert all(data_dir in file for file in joined_df.inputFiles())
    joined_df.collect()
    joined_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2
