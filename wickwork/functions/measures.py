"""Column expression helpers shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)

BASIS_POINTS = 10_000


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a double column over the rows matching `condition`, or return 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0.0))


def is_true(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return coalesce(condition, lit(False))


def min_time_literal(df: DataFrame, time_col: str) -> Column:
    """Collect the minimum timestamp as a literal for predicate pushdown; null if `df` is empty."""
    min_micros = df.select(F.min(unix_micros(time_col))).first()[0]
    return timestamp_micros(lit(min_micros).cast("long"))


def collect_distinct_values(df: DataFrame, *columns: Column) -> list[list]:
    """Collect distinct values per low-cardinality column (e.g. dates) for predicate pushdown."""
    return list(df.select(*map(collect_set, columns)).first())


def total_value_bytes() -> Column:
    """Sum the size of record values in bytes, counting nulls as 0."""
    return coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes")


def value_digest() -> Column:
    """Hash the record value with SHA-256 to detect duplicates without shuffling payloads."""
    return unhex(sha2("msg_value", 256))
