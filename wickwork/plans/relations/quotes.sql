-- Usable best bids and asks; `n` numbers them in order.
-- uses: messages
SELECT symbol, msg_ts, bid_price, ask_price, (bid_price + ask_price) / 2 AS mid,
    row_number() OVER (ORDER BY msg_ts, partition_id, msg_offset) AS n
FROM messages
WHERE topic = 'other' AND feed = 'bookTicker' AND symbol IS NOT NULL
    AND bid_price > 0 AND bid_price <= ask_price
