"""Decode broker records into typed rows. All functions support batch and streaming input.

A record's value is an envelope `{"symbol", "stream", "data", "ts"}`; the schema of `data` depends
on the feed.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    create_map,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    when,
)

from wickwork.functions import json_fields as json
from wickwork.functions.clock import DAY, MINUTE, SECOND, floor_time, shift
from wickwork.functions.json_fields import Field
from wickwork.functions.routing import extract_feed

RECORD_ID = ("partition_id", "msg_offset")
# Break timestamp ties by record ID so that results do not depend on arrival order.
TRADE_ORDER = ("event_ts", *RECORD_ID)
MESSAGE_ORDER = ("msg_ts", *RECORD_ID)

OHLCV = ("open", "high", "low", "close", "volume")

TRADE_FIELDS = {
    "price": json.number("data.p"),
    "quantity": json.number("data.q"),
    "event_ts": json.time("data.T"),
    "is_buyer_maker": json.flag("data.m"),
}
COLLECTOR_TS_FIELD = {"collector_ts": json.time("ts")}
STREAM = {"stream": json.text("stream")}
DEPTH_FIELDS = {"bids": json.nested_list("data.b"), "asks": json.nested_list("data.a")}
KLINE_VALUES = {
    "window_start": json.time("data.k.t"),
    "open": json.number("data.k.o"),
    "high": json.number("data.k.h"),
    "low": json.number("data.k.l"),
    "close": json.number("data.k.c"),
    "volume": json.number("data.k.v"),
}
KLINE_FIELDS = {
    **KLINE_VALUES,
    "trades": json.count("data.k.n"),
    "is_candle_closed": json.flag("data.k.x"),
    "interval_name": json.text("data.k.i"),
}


class FeedKind(NamedTuple):
    """A payload schema: the feeds that use it, its fields, and which fields are optional."""

    feeds: tuple[str, ...]
    fields: Mapping[str, Field]
    optional: tuple[str, ...] = ()


_FUNDING_FIELDS = {
    "funding_rate": json.number("data.r"),
    "next_funding_ts": json.time("data.T"),
}

# Payload schemas for the feeds in the mixed topic.
FEED_KINDS = {
    "book_ticker": FeedKind(
        ("bookTicker",),
        {
            "bid_price": json.number("data.b"),
            "bid_qty": json.number("data.B"),
            "ask_price": json.number("data.a"),
            "ask_qty": json.number("data.A"),
        },
    ),
    "ticker": FeedKind(
        ("ticker", "miniTicker"),
        {
            "close": json.number("data.c"),
            "change_pct": json.number("data.P"),
            "volume": json.number("data.v"),
        },
        optional=("change_pct",),
    ),
    "mark_price": FeedKind(
        ("markPrice",), {"mark_price": json.number("data.p"), **_FUNDING_FIELDS}
    ),
    "funding_rate": FeedKind(("fundingRate",), _FUNDING_FIELDS),
    "liquidation": FeedKind(
        ("forceOrder",),
        {
            "side": json.text("data.o.S"),
            "quantity": json.number("data.o.q"),
            "price": json.number("data.o.p"),
        },
    ),
    "open_interest": FeedKind(
        ("openInterest",), {"open_interest": json.number("data.oi")}
    ),
    "long_short": FeedKind(
        ("takerLongShortRatio",), {"long_short_ratio": json.number("data.lsr")}
    ),
}


def notional() -> Column:
    """Return the notional value: price times quantity."""
    return col("price") * col("quantity")


def taker_side() -> Column:
    """Return SELL if the buyer was the maker, BUY if not, or null if unknown."""
    return when(col("is_buyer_maker"), "SELL").when(~col("is_buyer_maker"), "BUY")


def has_positive_amounts() -> Column:
    """Check that price and quantity are both positive."""
    return (col("price") > 0) & (col("quantity") > 0)


def sanitized_event_time() -> Column:
    """Return `event_ts`, or `msg_ts` if they differ by over a day (e.g. an event time of 0)."""
    is_plausible = col("event_ts").between(shift("msg_ts", -DAY), shift("msg_ts", DAY))
    return when(is_plausible, col("event_ts")).otherwise(col("msg_ts"))


def decode(records: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse `symbol` and the given fields from each envelope. Unparseable values become null."""
    return json.with_fields(
        records, "msg_value", {"symbol": json.text("symbol"), **fields}
    )


def ticks(records: DataFrame) -> DataFrame:
    """Decode every trade record, including its exchange, collector and producer timestamps."""
    fields = {**TRADE_FIELDS, **COLLECTOR_TS_FIELD}
    return decode(records, fields).select(*RECORD_ID, "symbol", *fields, "msg_ts")


def trades(
    records: DataFrame, extra_fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Return valid trades: those with a symbol, an event time, and positive price and quantity.

    Duplicates are retained. `window_start` is the event time truncated to the UTC minute.
    """
    return filter_valid_trades(
        decode(records, {**TRADE_FIELDS, **(extra_fields or {})})
    )


def filter_valid_trades(decoded: DataFrame) -> DataFrame:
    """Filter to valid trades and add `window_start`. `TRADE_FIELDS` must already be decoded."""
    is_valid = (
        col("symbol").isNotNull() & col("event_ts").isNotNull() & has_positive_amounts()
    )
    return decoded.filter(is_valid).withColumn(
        "window_start", floor_time("event_ts", MINUTE)
    )


def first_listed_prices(records: DataFrame) -> DataFrame:
    """Return each depth record's first listed bid and ask, which may not be the best prices."""

    def get_first_price(side: str) -> Column:
        return json.to_number(f"get(get({side}, 0), 0)")

    return decode(records, DEPTH_FIELDS).select(
        *RECORD_ID,
        "symbol",
        get_first_price("bids").alias("bid_price"),
        get_first_price("asks").alias("ask_price"),
        "msg_ts",
    )


def depth_sizes(records: DataFrame) -> DataFrame:
    """Count the entries on each side of a depth message: 0 if absent, null if not an array."""
    data = json.tagged_value("msg_value", "data")
    allows_missing_sides = data.isNull() | (json.json_type(data) == "object")
    default_entries = when(allows_missing_sides, array())
    sides = {
        name: field.if_absent(default_entries) for name, field in DEPTH_FIELDS.items()
    }
    return _decode_feeds(records, ("depth",), sides).select(
        *RECORD_ID,
        "symbol",
        "msg_ts",
        array_size("bids").alias("bid_levels"),
        array_size("asks").alias("ask_levels"),
    )


def levels(records: DataFrame) -> DataFrame:
    """Explode depth records into one row per price level update.

    A quantity of 0 removes the level. `entry_no` is the update's index in its bid or ask array.
    """
    sides = explode(create_map(lit("bid"), "bids", lit("ask"), "asks"))
    amounts = struct(
        json.to_number("get(entry, 0)").alias("price"),
        json.to_number("get(entry, 1)").alias("quantity"),
    )
    message_columns = ("symbol", "window_start", *MESSAGE_ORDER)
    return (
        decode(records, DEPTH_FIELDS)
        .filter(col("symbol").isNotNull())
        .withColumn("window_start", floor_time("msg_ts", MINUTE))
        .select(*message_columns, sides.alias("side", "entries"))
        .select(
            *message_columns, "side", posexplode("entries").alias("entry_no", "entry")
        )
        .select(*message_columns, "side", "entry_no", inline(array(amounts)))
        .filter((col("price") > 0) & (col("quantity") >= 0))
    )


def klines(records: DataFrame) -> DataFrame:
    """Decode exchange candle messages, dropping any without a symbol, interval or start time."""
    return decode(records, KLINE_FIELDS).dropna(
        subset=["symbol", "interval_name", "window_start"]
    )


def closed_klines(records: DataFrame) -> DataFrame:
    """Return `klines` filtered to closed candles."""
    return klines(_prefilter_closed_klines(records)).filter("is_candle_closed")


def kline_rows(records: DataFrame) -> DataFrame:
    """Decode every kline record into a typed row, including both open and closed candles."""
    return decode(records, KLINE_FIELDS).select(*_kline_columns(), "is_candle_closed")


def closed_kline_rows(records: DataFrame) -> DataFrame:
    """Decode closed klines using the payload's symbol. Missing keys become 0 or an empty string."""
    defaults = {
        "window_start": timestamp_millis(lit(0)),
        **dict.fromkeys((*OHLCV, "trades"), lit(0)),
    }
    fields = {
        "symbol": json.text("data.k.s").if_absent(lit("")),
        "is_candle_closed": KLINE_FIELDS["is_candle_closed"],
        **{
            name: KLINE_FIELDS[name].if_absent(default)
            for name, default in defaults.items()
        },
    }
    closed = decode(_prefilter_closed_klines(records), fields).filter(
        "is_candle_closed"
    )
    return closed.select(*_kline_columns())


def feed_rows(records: DataFrame, kind: str) -> DataFrame:
    """Filter the mixed topic to one of `FEED_KINDS` and decode it into typed rows."""
    feeds, fields, _ = FEED_KINDS[kind]
    feed_columns = ["feed"] if len(feeds) > 1 else []
    return _decode_feeds(records, feeds, fields).select(
        *RECORD_ID, "symbol", "msg_ts", *feed_columns, *fields
    )


def mixed_feed_rows(records: DataFrame, field_kinds: Mapping[str, str]) -> DataFrame:
    """Decode several feed kinds in a single pass.

    `field_kinds` maps each field to its feed kind. The field is null in rows of any other kind.
    """
    feeds = tuple(
        dict.fromkeys(
            f for kind in field_kinds.values() for f in FEED_KINDS[kind].feeds
        )
    )
    fields = {name: FEED_KINDS[kind].fields[name] for name, kind in field_kinds.items()}
    masked_columns = {
        name: when(col("feed").isin(*FEED_KINDS[kind].feeds), col(name))
        for name, kind in field_kinds.items()
    }
    decoded = _decode_feeds(records, feeds, fields).filter(col("symbol").isNotNull())
    return decoded.withColumns(masked_columns)


def is_valid_quote() -> Column:
    """Check that a quote is positive and not crossed."""
    return (col("bid_price") > 0) & (col("bid_price") <= col("ask_price"))


def quotes(records: DataFrame) -> DataFrame:
    """Return valid best bid and ask quotes."""
    return feed_rows(records, "book_ticker").filter(
        col("symbol").isNotNull() & is_valid_quote()
    )


def liquidations(records: DataFrame) -> DataFrame:
    """Return valid liquidation orders."""
    decoded = feed_rows(records, "liquidation")
    return decoded.filter(col("symbol").isNotNull() & has_positive_amounts())


def funding_announcements(records: DataFrame) -> DataFrame:
    """Return rates announced before their funding time on the mark price or funding rate feed."""
    feeds = FEED_KINDS["mark_price"].feeds + FEED_KINDS["funding_rate"].feeds
    decoded = _decode_feeds(records, feeds, _FUNDING_FIELDS).dropna(
        subset=["symbol", "funding_rate"]
    )
    return decoded.filter(col("msg_ts") < col("next_funding_ts"))


def _decode_feeds(
    records: DataFrame, feeds: tuple[str, ...], fields: Mapping[str, Field]
) -> DataFrame:
    # Only parse values that contain a feed name or a Unicode escape that could be part of one.
    body = col("msg_value").cast("string")
    candidates = records.filter(reduce(or_, map(body.contains, (*feeds, "\\u00"))))
    decoded = decode(candidates, {**STREAM, **fields}).withColumn(
        "feed", extract_feed("stream")
    )
    return decoded.filter(col("feed").isin(*feeds))


def _prefilter_closed_klines(records: DataFrame) -> DataFrame:
    """Skip the frequent open-candle updates before parsing; closed klines always contain `true`."""
    return records.filter(col("msg_value").cast("string").contains("true"))


def _kline_columns() -> list[Column | str]:
    start = floor_time("window_start", SECOND).alias("window_start")
    return [*RECORD_ID, start, "symbol", *OHLCV, "trades"]
