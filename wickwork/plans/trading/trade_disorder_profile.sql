-- uses: trades
WITH arrivals AS (
    SELECT *, epoch_ms(max(event_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset))
        - epoch_ms(event_ts) AS lateness_ms
    FROM trades
)
SELECT delay_s, (SELECT count(*) FROM trades) AS trades, count(symbol) AS late_trades,
    count(DISTINCT (symbol, window_start)) FILTER (symbol IS NOT NULL) AS candles_affected,
    coalesce(sum(notional), 0) AS late_notional
FROM unnest([0, 1, 5, 30, 60, 120, 600, 3600]) AS delays(delay_s)
    LEFT JOIN arrivals ON lateness_ms > 1000 * delay_s
GROUP BY delay_s
