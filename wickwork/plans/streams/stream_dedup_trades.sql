-- uses: trades
SELECT DISTINCT ON (msg_value) symbol, event_ts, price, quantity, is_buyer_maker, collector_ts
FROM trades
