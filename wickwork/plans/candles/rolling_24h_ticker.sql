-- uses: minute_candles
SELECT *, 100 * (close - open) / open AS change_pct
FROM (
    SELECT symbol, window_start + INTERVAL 1 MINUTE AS as_of,
        first(open) OVER last_day AS open, max(high) OVER last_day AS high,
        min(low) OVER last_day AS low, close, sum(volume) OVER last_day AS volume,
        (sum(trades_count) OVER last_day)::BIGINT AS trades_count
    FROM minute_candles
    WINDOW last_day AS (
        PARTITION BY symbol ORDER BY window_start RANGE INTERVAL 1439 MINUTES PRECEDING)
)
