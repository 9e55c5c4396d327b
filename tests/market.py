"""Build messages and tables for tests. All symbols, prices and timestamps are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.tables import SCHEMAS, get_table_path

# Test times are millisecond offsets from this origin, the midnight at the end of a leap day.
ORIGIN = datetime(2024, 3, 1)
ORIGIN_MS = 1_709_251_200_000
SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

_ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class Message(NamedTuple):
    """A Kafka message that has not yet been assigned an offset."""

    value: bytes | None
    ms: float = 0
    key: bytes | None = None
    partition: int = 0


def timestamp_at(ms: float) -> datetime:
    """Return the naive UTC datetime `ms` milliseconds after `ORIGIN`."""
    return ORIGIN + timedelta(milliseconds=ms)


def make_envelope(ms: int, feed: str, data, symbol: str = "AAA") -> Message:
    """Wrap a payload in the JSON envelope that collectors publish."""
    fields = {"symbol": symbol, "stream": f"{symbol.lower()}@{feed}", "data": data}
    return Message(
        json.dumps({**fields, "ts": ORIGIN_MS + ms}).encode(), ms, symbol.encode()
    )


def trade(
    ms: int,
    price,
    quantity=1,
    symbol: str = "AAA",
    maker=False,
    sent: int | None = None,
) -> Message:
    """Build a trade message with event time `ms` and publish time `sent` (default: `ms`)."""
    data = {"p": str(price), "q": str(quantity), "T": ORIGIN_MS + ms, "m": maker}
    return make_envelope(ms if sent is None else sent, "aggTrade", data, symbol)


def depth(
    ms: int, bids: Sequence = (), asks: Sequence = (), symbol: str = "AAA"
) -> Message:
    """Build an order book update from changed (price, quantity) levels."""
    b, a = ([[str(item) for item in level] for level in side] for side in (bids, asks))
    return make_envelope(ms, "depth@100ms", {"b": b, "a": a}, symbol)


def make_kline(
    start_ms: int,
    ohlcv: Sequence,
    closed=True,
    interval="1m",
    symbol="AAA",
    sent: int | None = None,
) -> Message:
    """Build a kline (candlestick) message, published one minute after `start_ms` by default."""
    candle = {
        "t": ORIGIN_MS + start_ms,
        "s": symbol,
        "i": interval,
        "n": 1,
        "x": closed,
    }
    data = {"k": {**candle, **dict(zip("ohlcv", map(str, ohlcv)))}}
    return make_envelope(
        start_ms + MINUTE if sent is None else sent, f"kline_{interval}", data, symbol
    )


def make_quote(ms: int, bid, ask, symbol: str = "AAA") -> Message:
    """Build a quote message with the best bid and ask."""
    return make_envelope(
        ms, "bookTicker", {"b": str(bid), "B": "7", "a": str(ask), "A": "8"}, symbol
    )


def make_liquidation(
    ms: int, price=10, quantity=1, side="SELL", symbol: str = "AAA"
) -> Message:
    """Build a liquidation (`forceOrder`) message."""
    return make_envelope(
        ms, "forceOrder", {"o": {"S": side, "q": quantity, "p": price}}, symbol
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    row_dicts = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema string."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_record_rows(
    topic: str, messages: Iterable[Message], start_offset: int = 0
) -> list[tuple]:
    """Convert messages to Kafka record rows with consecutive offsets."""
    return [
        (
            message.key,
            message.value,
            topic,
            message.partition,
            offset,
            timestamp_at(message.ms),
            0,
        )
        for offset, message in enumerate(messages, start_offset)
    ]


def records(spark: SparkSession, topic: str, *messages: Message) -> DataFrame:
    """Build a DataFrame of Kafka records for `topic` from the given messages."""
    return make_dataframe(
        spark, SCHEMAS[f"{topic}_topic"], make_record_rows(topic, messages)
    )


class LandingZone:
    """A data directory whose tables start empty and grow by one Parquet file at a time."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._rows = dict.fromkeys(SCHEMAS, 0)
        for table_name in SCHEMAS:
            Path(get_table_path(self.path, table_name)).mkdir(parents=True)

    def add(self, table_name: str, rows: Sequence[Sequence]) -> None:
        """Append rows to a table as a new Parquet file."""
        file_path = f"{get_table_path(self.path, table_name)}/from-{self._rows[table_name]:06}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), file_path)
        self._rows[table_name] += len(rows)

    def publish(self, topic: str, *messages: Message) -> None:
        """Append messages to a topic's table, starting at its next offset."""
        table_name = f"{topic}_topic"
        self.add(table_name, make_record_rows(topic, messages, self._rows[table_name]))
