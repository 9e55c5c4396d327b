-- uses: messages
SELECT partition_id, msg_offset, symbol, price, quantity, event_ts, is_buyer_maker, collector_ts,
    msg_ts
FROM messages
WHERE topic = 'trade'
