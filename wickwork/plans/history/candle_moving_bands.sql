-- uses: candles
SELECT symbol, window_start, close, if(n >= 20, avg(close) OVER frame, NULL) AS middle,
    middle + 2 * stddev_pop(close) OVER frame AS upper_band,
    middle - 2 * stddev_pop(close) OVER frame AS lower_band,
    CASE WHEN close - upper_band > 1e-6 * close THEN 'above'
        WHEN lower_band - close > 1e-6 * close THEN 'below'
        WHEN n >= 20 THEN 'inside' END AS breakout
FROM candles
WINDOW frame AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
