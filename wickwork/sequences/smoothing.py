"""Exponential smoothing using window sums, avoiding a sequential pass over each key's history."""

from collections.abc import Mapping
from math import ceil, log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from wickwork.functions.clock import floor_div

# Limit weights within a block to this many orders of magnitude to stay well below overflow.
_WEIGHT_DIGITS = 100
# A weight this many orders of magnitude below 1 underflows to 0 in double precision.
_UNDERFLOW_DIGITS = 324


def with_decayed_sums(
    rows: DataFrame, key: str, terms: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add a column `y[i] = decay * y[i - 1] + term[i]` for each (term, decay), starting from 0.

    Rows are ordered by `position` within each key, and null terms are treated as 0. Within a block,
    y is a running sum of terms scaled by powers of the decay. Each block's final value is
    propagated to later blocks until its weight underflows to 0.
    """
    digits_per_row = [-log10(decay) for _, decay in terms.values()]
    block_size = ceil(_WEIGHT_DIGITS / max(digits_per_row))
    num_carry_blocks = ceil(_UNDERFLOW_DIGITS / (min(digits_per_row) * block_size))

    def weight(name: str, steps: Column) -> Column:
        return F.pow(lit(terms[name][1]), steps)

    offset_in_block = pmod("position", lit(block_size))
    scaled = rows.withColumns(
        {
            "_block": floor_div(col("position"), block_size),
            **{
                name: term * weight(name, -offset_in_block)
                for name, (term, _) in terms.items()
            },
        }
    )
    carryover = (
        scaled.groupBy("_block", key)
        .agg(
            *(
                (F.sum(name) * weight(name, lit(block_size))).alias(name)
                for name in terms
            )
        )
        .withColumn("_skipped", explode(sequence(lit(0), lit(num_carry_blocks))))
        .select(
            key,
            (col("_block") + col("_skipped") + 1).alias("_block"),
            *(
                (col(name) * weight(name, col("_skipped") * block_size)).alias(name)
                for name in terms
            ),
        )
    )
    running_window = (
        Window.partitionBy("_block", key)
        .orderBy(asc_nulls_first("position"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    decayed_sums = {
        name: coalesce(F.sum(name).over(running_window), lit(0.0))
        * weight(name, offset_in_block)
        for name in terms
    }
    return (
        scaled.unionByName(carryover, allowMissingColumns=True)
        .withColumns(decayed_sums)
        .filter(col("position").isNotNull())
        .drop("_block")
    )
