-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, bid_price, bid_qty, ask_price, ask_qty
FROM messages
WHERE topic = 'other' AND feed = 'bookTicker'
