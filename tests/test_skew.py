"""Test that joins with a hot key keep partitions balanced with AQE and auto-broadcast disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from tests.comparison import assert_same_rows
from wickwork.operators.skew import salted_join, skew_aware_join, prefilter_by_keys

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "10")
    return session.range(0, NUM_ROWS, 1, 10).withColumn(
        "key", col("id") % 2 * col("id")
    )


def assert_matches_without_skew(result_df: DataFrame, expected_df: DataFrame) -> None:
    partition_ids = result_df.select(
        spark_partition_id().alias("task"), "*"
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < NUM_ROWS / 5
    assert_same_rows(result_df.select(expected_df.columns), expected_df)


def test_skew_aware_join_distributes_hot_key(rows):
    lookup_df = rows.where("key < 999").groupBy("key").count()
    assert_matches_without_skew(
        skew_aware_join(rows, lookup_df, "key", "count", "id"),
        rows.join(lookup_df, "key", "left"),
    )


def test_salted_join_distributes_hot_key(rows):
    lookup_df = rows.where("key < 999").groupBy("key").count()
    joined_df = salted_join(rows, lookup_df, "key", floor(col("id") / 100))
    assert_matches_without_skew(joined_df, rows.join(lookup_df, "key", "left"))


def test_prefilter_by_keys_keeps_expected_rows_without_skew(rows):
    keys_df = rows.sparkSession.range(5).toDF("key")
    assert_matches_without_skew(
        prefilter_by_keys(rows, keys_df, ["key"]), rows.where("key < 5")
    )
    assert_matches_without_skew(
        prefilter_by_keys(rows, keys_df, ["key"], keep=False), rows.where("key >= 5")
    )
