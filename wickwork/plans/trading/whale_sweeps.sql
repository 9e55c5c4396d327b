-- uses: trades
WITH marked AS (
    SELECT *,
        lag(side) OVER in_order = side
            AND event_ts <= lag(event_ts) OVER in_order + INTERVAL 100 MILLISECONDS AS continues
    FROM trades
    WHERE side IS NOT NULL
    WINDOW in_order AS (PARTITION BY symbol ORDER BY n)
)
SELECT arg_min(partition_id, n) AS partition_id, arg_min(msg_offset, n) AS msg_offset, symbol, side,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts, arg_min(price, n) AS first_price,
    arg_max(price, n) AS last_price, count(*) AS trades_count, sum(notional) AS notional
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY symbol ORDER BY n) AS run FROM marked)
GROUP BY symbol, side, run
HAVING count(*) >= 2 AND sum(notional) >= 100000
