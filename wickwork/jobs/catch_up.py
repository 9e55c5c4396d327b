"""After an outage, rebuild only the minute candles affected by a consumer group's backlog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if
from pyspark.sql.types import StructType

from wickwork.functions.measures import is_true
from wickwork.operators import feeds
from wickwork.operators.candles import CANDLE_KEY, minute_candles
from wickwork.operators.skew import prefilter_by_keys
from wickwork.operators.topics import last_commits, offset_ranges
from wickwork.sinks.folders import materialize
from wickwork.sinks.tables import BatchLog, KeyedTable

CANDLE_GROUP = "candles-1m"


def catch_up(
    records: DataFrame, commits: DataFrame, output_path: str, group: str = CANDLE_GROUP
) -> DataFrame:
    """Fully recompute, upsert and return the candles affected by unconsumed trades.

    The first run starts from the group's commits, later runs from the checkpoint in `output_path`.
    Offsets are saved after the candles, so a failure in between causes reprocessing, not data loss.
    """
    schema = StructType.fromDDL("partition_id bigint, committed_offset bigint")
    offset_log = BatchLog(records.sparkSession, f"{output_path}/positions", schema)
    if offset_log.batch_ids():
        starting_offsets = offset_log.read_last()
    else:
        group_commits = commits.filter(
            (col("group_name") == group) & (col("topic") == "trade")
        )
        starting_offsets = last_commits(group_commits).select(*schema.names)

    # Snapshot the end offsets first, so records arriving during this run are left for the next.
    end_offsets = offset_ranges(records).select("partition_id", "end_offset")
    offset_bounds = materialize(
        end_offsets.join(starting_offsets, "partition_id", "full")
    )
    affected_candles = _rebuild_affected_candles(records, offset_bounds)

    candle_log = BatchLog(
        records.sparkSession, f"{output_path}/candles", affected_candles.schema
    )
    KeyedTable(candle_log, CANDLE_KEY).upsert(affected_candles)
    next_offset = coalesce("end_offset", "committed_offset")
    offset_log.append(offset_bounds.withColumn("committed_offset", next_offset))
    return candle_log.read_last()


def _rebuild_affected_candles(
    records: DataFrame, offset_bounds: DataFrame
) -> DataFrame:
    """Rebuild candles with unconsumed trades. If there are none, skip parsing consumed records."""
    offset = col("msg_offset")
    is_consumed = is_true(col("msg_offset") < col("committed_offset"))
    bounded_records = records.join(offset_bounds, "partition_id").filter(
        offset < col("end_offset")
    )
    columns = (
        *CANDLE_KEY,
        *feeds.TRADE_ORDER,
        "price",
        "quantity",
        is_consumed.alias("is_read"),
    )
    has_lag = col("end_offset") > coalesce("committed_offset", col("end_offset") - 1)
    if offset_bounds.filter(has_lag).isEmpty():
        bounded_records = bounded_records.limit(0)
    trades = materialize(
        feeds.trades(bounded_records.filter(~is_consumed)).select(*columns)
    )
    if not trades.isEmpty():
        consumed_trades = feeds.trades(bounded_records.filter(is_consumed)).select(
            *columns
        )
        trades = trades.union(prefilter_by_keys(consumed_trades, trades, CANDLE_KEY))
    unconsumed_count = count_if(~col("is_read")).alias("unread_trades")
    return minute_candles(trades, unconsumed_count).filter(col("unread_trades") > 0)
