"""Build a daily report from minute candles in two stages to allow cheap incremental updates.

`day_summaries` aggregates each day independently. `with_cross_day_metrics` then computes the
metrics that depend on earlier days, using only those summaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    get,
    inline,
    lead,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from wickwork.functions.clock import MINUTE, shift
from wickwork.operators.history import is_valid_candle

EMA_LENGTH = 26
REPORT_KEY = ("symbol", "trade_date")
REPORT_COLUMNS = (
    *REPORT_KEY,
    "candles",
    "streamed_candles",
    "close",
    "volume",
    "realized_vol",
    "ema_26",
)

_EMA_DECAY = 1 - 2 / (EMA_LENGTH + 1)


def day_summaries(candles: DataFrame) -> DataFrame:
    """Aggregate valid candles by symbol and `trade_date`.

    The result includes the intermediate columns required by `with_cross_day_metrics`.
    """
    latest_first = Window.partitionBy(*REPORT_KEY).orderBy(desc("window_start"))
    candle = struct("window_start", "close")
    age = row_number().over(latest_first) - 1
    return (
        candles.filter(is_valid_candle())
        .withColumns({"age": age, "previous": lead(candle).over(latest_first)})
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("candles"),
            count_if(col("origin") == "stream").alias("streamed_candles"),
            F.sum("volume").alias("volume"),
            F.min(candle).alias("first_candle"),
            F.max(candle).alias("last_candle"),
            F.sum(_squared_return(col("previous"), candle)).alias("inner_squares"),
            F.sum(
                (1 - _EMA_DECAY) * F.pow(lit(_EMA_DECAY), "age") * col("close")
            ).alias("ema_from_zero"),
        )
    )


def with_cross_day_metrics(summaries: DataFrame) -> DataFrame:
    """Add `close`, `realized_vol` (including the return across midnight) and end-of-day `ema_26`."""

    def append_ema(acc: Column, day: Column) -> Column:
        decayed_ema = element_at(acc, -1) * F.pow(lit(_EMA_DECAY), day["candles"])
        return array_append(acc, decayed_ema + day["ema_from_zero"])

    def add_close_and_volatility(day: Column, index: Column) -> Column:
        overnight = _squared_return(
            get("days", index - 1)["last_candle"], day["first_candle"]
        )
        intraday = day["inner_squares"]
        volatility = sqrt(coalesce(intraday + overnight, intraday, overnight))
        day_with_close = day.withField("close", day["last_candle"]["close"])
        return day_with_close.withField("realized_vol", volatility)

    # Each symbol has only a few hundred rows per year, so its full history fits in one array.
    days = sort_array(collect_list(struct(*summaries.columns))).alias("days")
    emas = aggregate("days", array(col("days")[0]["first_candle"]["close"]), append_ema)
    rows = zip_with(
        transform("days", add_close_and_volatility),
        F.slice(emas, 2, size("days")),
        lambda day, ema: day.withField("ema_26", ema),
    )
    return summaries.groupBy("symbol").agg(days).select(inline(rows))


def _squared_return(previous: Column, current: Column) -> Column:
    """Compute the squared log return, or null unless the candles are exactly one minute apart."""
    is_consecutive = current["window_start"] == shift(previous["window_start"], MINUTE)
    return when(is_consecutive, log(current["close"] / previous["close"]) ** 2)
