"""Archive raw records beyond the broker's retention period, partitioned by topic and date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
)

from wickwork.functions.clock import utc_date
from wickwork.functions.measures import min_time_literal, is_true, total_value_bytes
from wickwork.operators.topics import PARTITION, offset_ranges
from wickwork.sinks.folders import materialize
from wickwork.sinks.tables import BATCH_COLUMN
from wickwork.sources.archive import open_archive_log
from wickwork.sources.tables import RECORD_COLUMNS, union_all


class Archive:
    """Stores each record exactly once. An interrupted run commits nothing and can be retried."""

    def __init__(self, spark: SparkSession, path: str):
        self._increments = open_archive_log(spark, path)

    def add(self, records: DataFrame) -> None:
        """Append the records that are not yet archived as a single batch."""
        if self._increments.batch_ids():
            records = self._lacking(records)
        self._increments.append(records.withColumn("msg_date", utc_date("msg_ts")))

    def records(self) -> DataFrame:
        """Return all archived records in the record schema, ready for replay."""
        return self._increments.read().select(*RECORD_COLUMNS)

    def manifest(self) -> DataFrame:
        """Return statistics per topic, date and partition, including rows added by the last run."""
        last_batch_id = max(self._increments.batch_ids(), default=0)
        return (
            self._increments.versions()
            .groupBy("topic", "msg_date", "partition_id")
            .agg(
                count("*").alias("records"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                total_value_bytes(),
                count_if(col(BATCH_COLUMN) == last_batch_id).alias("added_by_last_run"),
            )
        )

    def _lacking(self, records: DataFrame) -> DataFrame:
        """Return unarchived records, scanning the archive only from the earliest input date.

        Records past a partition's last archived offset are always new. The rest are compared using
        bitmaps of 64 offsets each, so payloads are not shuffled unless very many are missing.
        """
        min_date = utc_date(min_time_literal(records, "msg_ts"))
        archived = self._increments.read().filter(col("msg_date") >= min_date)
        with_bounds = records.join(
            materialize(offset_ranges(archived)), list(PARTITION), "left"
        )
        is_past_end = ~is_true(col("msg_offset") < col("end_offset"))
        missing_bitmaps = materialize(
            _missing_offset_bitmaps(with_bounds.filter(~is_past_end), archived)
        )
        missing_records = (
            records.withColumn("word", _offset_word_index())
            .join(missing_bitmaps, [*PARTITION, "word"])
            .filter(col("missing").bitwiseAND(_offset_bit_mask()) != 0)
        )
        return union_all([with_bounds.filter(is_past_end), missing_records]).select(
            *RECORD_COLUMNS
        )


def _missing_offset_bitmaps(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    """Return a bitmap of incoming offsets not yet archived, per partition and 64-offset `word`."""
    sides = {"offered": incoming, "held": archived}
    offset_bits = union_all(
        df.select(
            *PARTITION,
            _offset_word_index().alias("word"),
            _offset_bit_mask().alias(side)
        )
        for side, df in sides.items()
    )
    missing = bit_or("offered").bitwiseAND(
        bitwise_not(coalesce(bit_or("held"), lit(0)))
    )
    return (
        offset_bits.groupBy(*PARTITION, "word")
        .agg(missing.alias("missing"))
        .filter("missing != 0")
    )


def _offset_word_index() -> Column:
    return shiftright("msg_offset", 6)


def _offset_bit_mask() -> Column:
    return expr("shiftleft(1L, int(msg_offset & 63))")
