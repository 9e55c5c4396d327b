"""Validate topic records and quarantine the invalid ones."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from wickwork.operators.quality import with_rejection_reason
from wickwork.sinks.tables import publish
from wickwork.sources.tables import union_all


class ValidationResult(NamedTuple):
    """Valid and quarantined records read back from storage, with `good`/`bad` counts per topic."""

    good: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def validate_topics(
    records_by_topic: Mapping[str, DataFrame], output_path: str
) -> ValidationResult:
    """Write each record, bytes unchanged, to partition `verdict=good` or `verdict=quarantine`."""
    validated = union_all(
        with_rejection_reason(records, topic)
        for topic, records in records_by_topic.items()
    )
    verdict = when(col("reason").isNull(), "good").otherwise("quarantine")
    published = publish(
        validated.withColumn("verdict", verdict), output_path, ["verdict"]
    )
    is_valid = col("verdict") == "good"
    return ValidationResult(
        good=published.filter(is_valid).drop("verdict", "reason"),
        quarantined=published.filter(~is_valid).drop("verdict"),
        counts=published.groupBy("topic").agg(
            count_if(is_valid).alias("good"), count_if(~is_valid).alias("bad")
        ),
    )
