-- uses: trades
SELECT symbol, date_trunc('hour', msg_ts) AS window_start, count(*) AS trades,
    count(*) FILTER (event_ts > collector_ts) AS early_trades,
    max(epoch_ms(event_ts) - epoch_ms(collector_ts)) FILTER (event_ts > collector_ts)
        AS max_lead_ms,
    2 * early_trades > count(*) AS is_behind
FROM (SELECT * EXCLUDE (window_start) FROM trades)
WHERE collector_ts IS NOT NULL
GROUP BY 1, 2
