-- uses: candles
SELECT symbol, window_start AS after_ts, lead(window_start) OVER in_order AS before_ts,
    coalesce(lead(minute_no) OVER in_order - 1, max(minute_no) OVER ()) - minute_no AS missing_minutes
FROM (SELECT symbol, window_start, dense_rank() OVER (ORDER BY window_start) AS minute_no FROM candles)
WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start)
QUALIFY missing_minutes > 0
