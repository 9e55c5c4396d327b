"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 1000
_MIN_HOT_KEY_ROWS = 32
_KEY_HASH_BUCKETS = 2**22


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, weight: str, identity: str
) -> DataFrame:
    """Left-join `df` to a narrow lookup table with one row per key, avoiding partition skew.

    The lookup's `weight` column holds the row count for each key. The top `MAX_HOT_KEYS` keys are
    resolved by a broadcast join, and their rows are salted by `identity` for the shuffle join.
    No other key can account for more than 0.1 percent of the rows. `lookup` is read twice.
    """
    value_cols = [name for name in lookup.columns if name != key]
    hot_lookup = (
        lookup.filter(col(weight) >= _MIN_HOT_KEY_ROWS)
        .orderBy(desc(weight), key)
        .limit(MAX_HOT_KEYS)
        .select(key, struct(*value_cols).alias("_crowded"))
    )
    full_lookup = lookup.select(
        key, F.hash(key).alias("_route"), struct(*value_cols).alias("_other")
    )
    salt = when(col("_crowded").isNull(), F.hash(key)).otherwise(F.hash(key, identity))
    matched_values = coalesce("_crowded", "_other")
    return (
        df.join(broadcast(hot_lookup), key, "left")
        .withColumn("_route", salt)
        .join(full_lookup, [key, "_route"], "left")
        .select(*df.columns, *(matched_values[name].alias(name) for name in value_cols))
    )


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt: Column) -> DataFrame:
    """Left-join `df` to `lookup`, spreading each key's rows across partitions by `salt`.

    Lookup rows are replicated only for salt values that occur with their key. `df` is read twice.
    """
    df = df.withColumn("_lane", salt)
    salted_lookup = df.select(key, "_lane").distinct().join(lookup, key)
    return df.join(salted_lookup, [key, "_lane"], "left").drop("_lane")


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], keep: bool = True
) -> DataFrame:
    """Filter `df` to the keys in `lookup` without shuffling it. False positives are possible.

    Keys are hashed into a fixed number of buckets to bound the broadcast size. With `keep=False`,
    return the exact complement instead.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_HASH_BUCKETS))
    lookup_buckets = broadcast(lookup.select(bucket.alias("_slot")).distinct())
    return df.join(
        lookup_buckets, bucket == col("_slot"), "left_semi" if keep else "left_anti"
    )
