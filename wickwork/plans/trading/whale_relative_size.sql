-- uses: trades
SELECT partition_id, msg_offset, symbol, event_ts, notional,
    avg(notional) OVER (
        PARTITION BY symbol ORDER BY n ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS baseline,
    notional / baseline AS multiple
FROM trades
QUALIFY n > 20 AND notional >= 20 * baseline
