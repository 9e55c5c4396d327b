-- uses: minute_candles
SELECT *, false AS is_filled FROM minute_candles
UNION ALL
SELECT symbol, unnest(range(window_start + INTERVAL 1 MINUTE, next_start, INTERVAL 1 MINUTE)),
    close, close, close, close, 0, 0, true
FROM (
    SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
    FROM minute_candles
)
WHERE next_start <= window_start + INTERVAL 61 MINUTES
