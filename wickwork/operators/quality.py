"""Data quality checks for topics: invalid records, collector errors and schema drift."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    min_by,
    octet_length,
    size,
    struct,
    transform,
    upper,
    when,
)

from wickwork.functions import json_fields as json
from wickwork.functions.clock import HOUR, floor_time, millis_between, utc_date
from wickwork.functions.measures import is_true, value_digest
from wickwork.functions.routing import (
    FALLBACK_TOPIC,
    UNKNOWN,
    extract_feed,
    stream_name,
    resolve_topic,
)
from wickwork.operators import feeds

# Fields that a valid record must contain, by topic.
_REQUIRED_FIELDS = {
    "trade": {
        name: feeds.TRADE_FIELDS[name] for name in ("event_ts", "price", "quantity")
    },
    "depth": feeds.DEPTH_FIELDS,
    "kline": feeds.KLINE_VALUES,
    FALLBACK_TOPIC: {**feeds.STREAM, "data": json.map_field("data")},
}


def with_rejection_reason(records: DataFrame, topic: str) -> DataFrame:
    """Add a `reason` column with each record's first validation failure, or null if it is valid."""
    decoded = feeds.decode(records, _REQUIRED_FIELDS[topic])
    return decoded.select(*records.columns, rejection_reason(topic).alias("reason"))


def rejection_reason(topic: str) -> Column:
    """Return the first validation failure of a decoded `topic` record, or null if it is valid."""
    fields = _REQUIRED_FIELDS[topic]
    has_valid_fields = reduce(and_, (col(name).isNotNull() for name in fields))
    if topic == "trade":
        has_valid_fields = is_true(has_valid_fields & feeds.has_positive_amounts())
    if "data" in fields:
        is_missing_data = _is_empty(col("data"))
    else:
        data = json.tagged_members(json.tagged_value("msg_value", "data"))
        is_missing_data = ~has_valid_fields & _is_empty(data)
    return (
        when(~is_true(octet_length("msg_value") > 0), "empty")
        .when(~col("is_object"), "malformed")
        .when(col("symbol").isNull(), "no_symbol")
        .when(is_missing_data, "no_data")
        .when(~has_valid_fields, "bad_fields")
    )


def envelope_audit(records: DataFrame) -> DataFrame:
    """Count key, symbol casing, stream and routing errors and producer retries per topic and day.

    Within a partition, every duplicate after an envelope's first occurrence counts as a retry.
    """
    symbol, stream = col("symbol"), col("stream")
    checks = {
        "envelopes": lit(True),
        "wrong_key": ~col("msg_key").eqNullSafe(symbol.cast("binary")),
        "not_upper": symbol != upper(symbol),
        "wrong_stream": ~stream.startswith(stream_name(symbol, lit(""))),
        "misrouted": col("topic") != resolve_topic(extract_feed(stream)),
    }
    envelopes = (
        feeds.decode(records, feeds.STREAM)
        .dropna(subset=["symbol", "stream"])
        .withColumns(
            {**checks, "msg_date": utc_date("msg_ts"), "digest": value_digest()}
        )
    )
    # Use grouping sets to aggregate in one pass: by day for the checks, by digest to deduplicate.
    day_key = ("topic", "msg_date")
    dedup_key = ("topic", "partition_id", "digest")
    grouped = envelopes.groupingSets([day_key, dedup_key], *dedup_key, "msg_date").agg(
        min_by(utc_date("msg_ts"), "msg_offset").alias("first_date"),
        *(count_if(name).alias(name) for name in checks),
    )
    is_daily_total = col("digest").isNull()
    totals = {name: F.sum(when(is_daily_total, col(name))) for name in checks}
    return grouped.groupBy("topic", col("first_date").alias("msg_date")).agg(
        *(total.alias(name) for name, total in totals.items()),
        (totals["envelopes"] - count_if(~is_daily_total)).alias("retries"),
    )


def clock_skew(trades: DataFrame) -> DataFrame:
    """Count trades whose collector timestamp precedes their event time, per symbol and hour.

    Network latency only adds time, so the lead is a lower bound on the collector's clock lag.
    `is_behind` requires a majority of trades; isolated cases more likely have a bad event time.
    """
    lead_ms = millis_between("collector_ts", "event_ts")
    early_trades = count_if(lead_ms > 0)
    return (
        trades.dropna(subset=["collector_ts"])
        .groupBy("symbol", floor_time("msg_ts", HOUR).alias("window_start"))
        .agg(
            count("*").alias("trades"),
            early_trades.alias("early_trades"),
            F.max(when(lead_ms > 0, lead_ms)).alias("max_lead_ms"),
            (2 * early_trades > count("*")).alias("is_behind"),
        )
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Report each feed's fields and JSON types, two levels deep, with first and last seen times.

    Messages have few distinct shapes, so they are grouped by shape and only the shapes are parsed.
    """

    def describe_field(path: Column, value: Column) -> Column:
        return struct(
            path.alias("field_path"), json.json_type(value).alias("json_type")
        )

    def describe_with_children(member: Column) -> Column:
        children = transform(
            map_entries(json.tagged_members(member["value"])),
            lambda child: describe_field(
                concat_ws(".", member["key"], child["key"]), child["value"]
            ),
        )
        parent = describe_field(member["key"], member["value"])
        return array_prepend(coalesce(children, array()), parent)

    shapes = records.groupBy("topic", json.skeleton("msg_value").alias("shape")).agg(
        count("*").alias("records"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    data = json.tagged_members(json.tagged_value("shape", "data"))
    fields = array_distinct(
        flatten(transform(map_entries(data), describe_with_children))
    )
    return (
        json.with_fields(shapes, "shape", feeds.STREAM)
        .filter("is_object")
        .withColumn("feed", coalesce(extract_feed("stream"), lit(UNKNOWN)))
        .select("*", inline(fields))
        .groupBy("topic", "feed", "field_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _is_empty(members: Column) -> Column:
    return ~is_true(size(members) > 0)
