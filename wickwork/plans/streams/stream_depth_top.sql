-- uses: messages
SELECT partition_id, msg_offset, symbol, first_bid AS bid_price, first_ask AS ask_price, msg_ts
FROM messages
WHERE topic = 'depth'
