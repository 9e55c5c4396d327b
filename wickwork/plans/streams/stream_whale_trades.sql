-- uses: trades
SELECT partition_id, msg_offset, symbol, event_ts, price, quantity, notional, side
FROM trades
WHERE notional >= 100000
