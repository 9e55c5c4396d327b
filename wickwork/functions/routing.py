"""Build and parse stream names, such as `zorvusd@depth@100ms`, and route them to topics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, lower, split, when

# Keywords that route a stream to each topic, checked in this order.
TOPIC_KEYWORDS = {
    "depth": ("depth",),
    "trade": ("trade", "aggTrade"),
    "kline": ("kline",),
}
FALLBACK_TOPIC = "other"
UNKNOWN = "unknown"


def stream_name(symbol: Column, feed: Column) -> Column:
    """Build the stream name used to subscribe to a symbol's feed."""
    return concat(lower(symbol), lit("@"), feed)


def extract_feed(stream: Column | str) -> Column:
    """Return the second @-delimited segment of a stream name, or null if there is none."""
    return get(split(stream, "@"), 1)


def resolve_topic(name: Column) -> Column:
    """Return the first topic with a keyword in `name` (case-sensitive), or the fallback topic."""
    matches = (
        when(reduce(or_, map(name.contains, keywords)), topic)
        for topic, keywords in TOPIC_KEYWORDS.items()
    )
    return coalesce(*matches, lit(FALLBACK_TOPIC))
