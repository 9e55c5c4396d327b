-- uses: trades
SELECT *,
    CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END * 10000 * (later_price - price) / price
        AS impact_bps
FROM (
    SELECT whale.partition_id, whale.msg_offset, horizon_s, whale.symbol, whale.event_ts, whale.side,
        whale.price, arg_max(later.price, later.n) AS later_price
    FROM (SELECT *, unnest([1, 10, 60, 300]) AS horizon_s FROM trades WHERE notional >= 100000) AS whale
        LEFT JOIN trades AS later ON later.symbol = whale.symbol AND later.event_ts > whale.event_ts
            AND later.event_ts <= whale.event_ts + to_seconds(horizon_s)
    GROUP BY ALL
)
