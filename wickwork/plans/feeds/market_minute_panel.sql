-- uses: minute_candles, liquidations
WITH readings AS (
    SELECT candle.symbol, window_start, candle.close, candle.volume,
        arg_max(price, n) FILTER (feed = 'markPrice' AND price > 0) AS mark_price,
        arg_max(open_interest, n)
            FILTER (feed = 'openInterest' AND open_interest > 0) AS open_interest,
        arg_max(long_short_ratio, n)
            FILTER (feed = 'takerLongShortRatio' AND long_short_ratio > 0) AS long_short_ratio
    FROM minute_candles AS candle LEFT JOIN (
        SELECT *, row_number() OVER (ORDER BY msg_ts, partition_id, msg_offset) AS n
        FROM messages
        WHERE topic = 'other'
    ) AS other ON other.symbol = candle.symbol
        AND msg_ts >= window_start - INTERVAL 59 MINUTES AND msg_ts < window_start + INTERVAL 1 MINUTE
    GROUP BY ALL
)
SELECT readings.*, 10000 * (close - mark_price) / mark_price AS basis_bps,
    coalesce(liquidated, 0) AS liquidated_notional
FROM readings LEFT JOIN (
    SELECT symbol, date_trunc('minute', msg_ts) AS window_start, sum(notional) AS liquidated
    FROM liquidations
    GROUP BY ALL
) USING (symbol, window_start)
