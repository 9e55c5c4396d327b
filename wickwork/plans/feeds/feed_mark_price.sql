-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, price AS mark_price, funding_rate,
    event_ts AS next_funding_ts
FROM messages
WHERE topic = 'other' AND feed = 'markPrice'
