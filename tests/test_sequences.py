"""Test block-wise operations against Python reference loops, using small blocks to cross many boundaries."""

from datetime import timedelta
from itertools import product
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparison import to_sorted_tuples
from tests.market import timestamp_at, make_dataframe
from wickwork.functions.clock import floor_to
from wickwork.sequences import scan
from wickwork.sequences.segments import SpreadRule, with_segments
from wickwork.sequences.sessions import Sessionizer
from wickwork.sequences.smoothing import with_decayed_sums
from wickwork.sequences.spans import aggregate_covering_spans
from wickwork.sequences.windows import (
    MAX,
    SUM,
    aggregate_forward_window,
    asof_join_with_tolerance,
    with_overlapping_blocks,
)

EVENT_SCHEMA = "id int, key string, time int, value int"
BLOCK_SIZE = 10


@pytest.fixture
def events() -> list[tuple]:
    """Generate events with a hot key, a null key, null values and a third of the rows at one timestamp."""
    rng = Random(1)
    keys = ["hot"] * 4 + ["cold", None]
    values = [None, *range(-3, 9)]
    random_key_times = [(rng.choice(keys), rng.randrange(-50, 200)) for _ in range(200)]
    key_times = rng.sample(random_key_times + [("hot", 55)] * 100, k=300)
    return [
        (id, key, time, rng.choice(values)) for id, (key, time) in enumerate(key_times)
    ]


def reference_aggregates(values: list) -> tuple:
    non_null = [value for value in values if value is not None]
    return (
        (sum(non_null), max(non_null), non_null[-1]) if non_null else (None, None, None)
    )


def make_aggregates() -> dict:
    factories = {"total": scan.sum_of, "most": scan.max_of, "last": scan.last_of}
    return {name: factory("value") for name, factory in factories.items()}


@pytest.mark.parametrize(
    "inclusive, may_crowd", [(False, False), (True, False), (False, True)]
)
def test_running_aggregates_match_reference(
    spark, events, monkeypatch, inclusive, may_crowd
):
    monkeypatch.setattr(scan, "MAX_BLOCK_ROWS", 8)
    block = floor_to(col("time"), BLOCK_SIZE)
    events_df = make_dataframe(spark, EVENT_SCHEMA, events)
    result_df = scan.with_running_aggregates(
        events_df,
        ["key"],
        ["time", "id"],
        block,
        make_aggregates(),
        inclusive,
        may_crowd,
    )

    sorted_events = sorted(events, key=lambda event: (event[2], event[0]))
    expected = [
        (
            id,
            *reference_aggregates(
                [
                    event[3]
                    for event in sorted_events[: index + inclusive]
                    if event[1] == key
                ]
            ),
        )
        for index, (id, key, _, _) in enumerate(sorted_events)
    ]
    assert to_sorted_tuples(result_df, "id", *make_aggregates()) == sorted(expected)


def test_skewed_timestamp_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(scan, "MAX_BLOCK_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = make_dataframe(
        session, EVENT_SCHEMA, [(id, "hot", 0, 1) for id in range(1_000)]
    )
    numbered_df = scan.with_position(
        skewed_df, ["key"], ["time", "id"], col("time"), may_crowd=True
    )
    actual = to_sorted_tuples(
        numbered_df.withColumn("task", spark_partition_id()), "id", "position", "task"
    )
    assert all(id == position for id, position, _ in actual)
    assert len({partition_id for _, _, partition_id in actual}) > 1


@pytest.mark.parametrize("max_block_rows", [8, 1_000])
def test_asof_join_includes_events_at_or_before_probe_time(
    spark, events, monkeypatch, max_block_rows
):
    monkeypatch.setattr(scan, "MAX_BLOCK_ROWS", max_block_rows)
    probes = list(product(("hot", "cold", "absent"), (-99, 0, 54, 55, 55, 999)))
    result_df = scan.asof_join(
        make_dataframe(spark, "key string, time int", probes),
        make_dataframe(spark, EVENT_SCHEMA, events),
        ["key"],
        ["time", "id"],
        floor_to(col("time"), BLOCK_SIZE),
        make_aggregates(),
    )
    sorted_events = sorted(events, key=lambda event: (event[2], event[0]))
    expected = [
        (
            key,
            time,
            *reference_aggregates(
                [row[3] for row in sorted_events if row[1] == key and row[2] <= time]
            ),
        )
        for key, time in sorted(probes)
    ]
    assert to_sorted_tuples(result_df, "key", "time", *make_aggregates()) == expected


def test_rank_orders_by_descending_score_then_tiebreaker(spark):
    scores = [
        ("a", 0, 0.0),
        ("a", 1, 7.5),
        ("a", 2, 7.5),
        ("a", 3, 7.5001),
        ("b", 4, 1e9),
    ]
    scores_df = make_dataframe(spark, "key string, id int, score double", scores)
    ranked_df = scan.with_rank(scores_df, ["key"], "score", ["id"])
    assert to_sorted_tuples(ranked_df, "id", "rank") == [
        (0, 4),
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.parametrize("anchored", [False, True])
@pytest.mark.parametrize("chunk_rows", [1, 7, 1_000])
def test_segments_are_independent_of_chunk_size(spark, anchored, chunk_rows):
    rng = Random(2)
    series = {
        "walk": [0.0],
        "flat": [3.0] * 30,
        "rising": [n / 2 for n in range(42)],
        "one": [9.0],
    }
    for _ in range(150):
        series["walk"].append(series["walk"][-1] + rng.choice([-2, -1, 0, 0, 1, 2, 9]))
    rule = SpreadRule(lambda low, high: high - low >= 5, anchored)

    expected = []
    for key, values in series.items():
        segment, segment_values = 1, [0.0] * anchored
        for position, value in enumerate(values):
            segment_values.append(value)
            spread = max(segment_values) - min(segment_values)
            expected.append((key, position, segment, spread if spread >= 5 else None))
            if spread >= 5:
                segment = segment + 1
                segment_values = [value] * anchored

    rows = [
        (key, *point) for key, values in series.items() for point in enumerate(values)
    ]
    points_df = make_dataframe(spark, "key string, position bigint, value double", rows)
    result_df = with_segments(points_df, "key", "value", rule, chunk_rows)
    assert to_sorted_tuples(
        result_df, "key", "position", "segment", "closing_spread"
    ) == sorted(expected)


def test_decayed_sums_carry_across_block_boundaries(spark):
    rng = Random(3)
    terms = [1e6, None] + [0.0] * 700 + [rng.uniform(0, 1) for _ in range(1_300)]
    decays = {"fast": 0.5, "slow": 0.99}
    terms_df = make_dataframe(spark, "position bigint, term double", enumerate(terms))
    terms_df = terms_df.withColumn("key", lit(1))
    result_df = with_decayed_sums(
        terms_df, "key", {n: (col("term"), d) for n, d in decays.items()}
    )

    actual = to_sorted_tuples(result_df, "position", *decays)
    for column_index, decay in enumerate(decays.values(), 1):
        expected = [0.0]
        for term in terms:
            expected.append(decay * expected[-1] + (term or 0))
        assert [row[column_index] for row in actual] == pytest.approx(
            expected[1:], rel=1e-11, abs=0
        )


@pytest.mark.parametrize("last_point", [7, 8, 700])
def test_covering_span_counts_match_reference(spark, last_point):
    rng = Random(4)
    starts = [rng.randint(1, last_point) for _ in range(60)]
    stops = (rng.choice([None, rng.randint(start, last_point) + 1]) for start in starts)
    spans = list(zip(starts, stops))
    points = range(1, last_point + 1)
    result_df = aggregate_covering_spans(
        make_dataframe(spark, "key int, at bigint", [(1, point) for point in points]),
        make_dataframe(
            spark,
            "key int, start bigint, stop bigint, n bigint",
            [(1, *s, 1) for s in spans],
        ),
        "key",
        [F.sum("n").alias("n")],
        last_point,
    )
    expected_counts = (
        sum(start <= point < (stop or inf) for start, stop in spans) for point in points
    )
    assert to_sorted_tuples(result_df, "at", "n") == list(
        zip(points, (n or None for n in expected_counts))
    )


def test_overlapping_blocks_replicate_only_trailing_rows(spark):
    replicated_df = with_overlapping_blocks(
        spark.range(-2, 6), col("id"), size=4, reach=1
    ).filter("not is_own")
    assert to_sorted_tuples(replicated_df, "id", "block") == [(-1, 0), (3, 4)]
    with pytest.raises(ValueError):
        with_overlapping_blocks(spark.range(1), col("id"), size=4, reach=5)


def test_lookback_window_is_closed_and_forward_window_is_half_open(spark):
    values_by_ms = {ms: ms % 7 for ms in Random(5).sample(range(-40, 120), 25)}
    probes_df = make_dataframe(
        spark,
        "key int, time timestamp",
        [(1, timestamp_at(ms)) for ms in range(-50, 130)],
    )
    events_df = make_dataframe(
        spark,
        "key int, time timestamp, total bigint, most bigint",
        [(1, timestamp_at(ms), value, value) for ms, value in values_by_ms.items()],
    )
    window_duration = timedelta(milliseconds=10)

    def get_values_between(first_ms: int, last_ms: int) -> list[int]:
        return [
            values_by_ms[ms]
            for ms in range(first_ms, last_ms + 1)
            if ms in values_by_ms
        ]

    lookback_df = asof_join_with_tolerance(
        probes_df, events_df, "key", "time", {"total": window_duration}
    )
    assert to_sorted_tuples(lookback_df, "time", "total") == [
        (timestamp_at(ms), reference_aggregates(get_values_between(ms - 10, ms))[2])
        for ms in range(-50, 130)
    ]
    forward_df = aggregate_forward_window(
        probes_df,
        events_df,
        "key",
        "time",
        window_duration,
        {"total": SUM, "most": MAX},
    )
    assert to_sorted_tuples(forward_df, "time", "total", "most") == [
        (timestamp_at(ms), *reference_aggregates(get_values_between(ms, ms + 9))[:2])
        for ms in range(-50, 130)
    ]


def test_sessions_merge_when_gap_equals_max_gap(spark):
    spans = [
        (0, 0),
        (10, 10),
        (20, 100),
        (30, 40),
        (110, 110),
        (120.001, 121),
        (120.001, 121),
    ]
    rows = [(1, timestamp_at(start), timestamp_at(end), 1) for start, end in spans] + [
        (2, timestamp_at(115), timestamp_at(115), 1)
    ]
    spans_df = make_dataframe(
        spark, "key int, start_ts timestamp, end_ts timestamp, n bigint", rows
    )
    sessionizer = Sessionizer(
        ["key"], timedelta(milliseconds=10), [F.sum("n").alias("n")]
    )
    merged_df = sessionizer.merge(sessionizer.condense(spans_df))
    assert to_sorted_tuples(merged_df, "key", "start_ts", "end_ts", "n") == [
        (1, timestamp_at(0), timestamp_at(110), 5),
        (1, timestamp_at(120.001), timestamp_at(121), 2),
        (2, timestamp_at(115), timestamp_at(115), 1),
    ]
