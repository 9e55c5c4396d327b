-- uses: trades, current_candles
SELECT *, (count(*) OVER (PARTITION BY symbol, window_start))::INT AS loads
FROM (
    SELECT *, 0 AS load_no FROM current_candles
    UNION ALL
    SELECT symbol, window_start, arg_min(price, n), max(price), min(price), arg_max(price, n),
        sum(quantity), count(*), if(msg_ts < '2024-03-01 00:02:00', 1, 2)
    FROM trades
    GROUP BY ALL
)
QUALIFY load_no = max(load_no) OVER (PARTITION BY symbol, window_start)
