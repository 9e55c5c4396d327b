-- uses: minute_candles, current_candles
SELECT symbol, window_start, window_start::DATE AS trade_date, open, high, low, close, volume,
    trades_count, origin
FROM (
    SELECT *, 'stream' AS origin FROM minute_candles
    UNION ALL
    SELECT *, 'history' FROM current_candles ANTI JOIN minute_candles USING (symbol, window_start)
)
