-- Usable trades; `n` numbers each symbol's in order.
-- uses: messages
SELECT partition_id, msg_offset, msg_ts, msg_value, symbol, event_ts, price, quantity,
    is_buyer_maker, collector_ts,
    price * quantity AS notional,
    CASE is_buyer_maker WHEN true THEN 'SELL' WHEN false THEN 'BUY' END AS side,
    date_trunc('minute', event_ts) AS window_start,
    row_number() OVER (PARTITION BY symbol ORDER BY event_ts, partition_id, msg_offset) AS n
FROM messages
WHERE topic = 'trade' AND symbol IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND quantity > 0
