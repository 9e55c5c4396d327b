-- uses: minute_candles, current_candles
WITH stored AS (
    SELECT *, true AS is_streamed FROM minute_candles
    UNION ALL
    SELECT *, false FROM current_candles ANTI JOIN minute_candles USING (symbol, window_start)
), usable AS (
    SELECT *, ln(close / max(close) OVER (
        PARTITION BY symbol ORDER BY window_start
        RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)) AS log_return
    FROM stored
    WHERE len([x FOR x IN [open, high, low, close, volume] IF x > 0 AND isfinite(x)]) = 5
), days AS (
    SELECT symbol, window_start::DATE AS trade_date, count(*) AS candles,
        count(*) FILTER (is_streamed) AS streamed_candles, arg_max(close, window_start) AS close,
        sum(volume) AS volume, sqrt(sum(log_return * log_return)) AS realized_vol,
        list(close ORDER BY window_start) AS closes
    FROM usable
    GROUP BY ALL
)
SELECT * EXCLUDE (closes), list_reduce(
    flatten(list(closes) OVER (PARTITION BY symbol ORDER BY trade_date)),
    lambda average, price: average + 2 / 27 * (price - average)) AS ema_26
FROM days
