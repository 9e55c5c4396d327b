-- uses: candles
SELECT symbol, window_start::DATE AS trade_date, count(*) AS candles,
    count(log_return) AS returns_count, sqrt(sum(log_return * log_return)) AS realized_vol,
    min(log_return) AS worst_return, max((peak - close) / peak) AS max_drawdown
FROM (
    SELECT *, max(close) OVER (PARTITION BY symbol, window_start::DATE ORDER BY n) AS peak
    FROM candles
)
GROUP BY ALL
