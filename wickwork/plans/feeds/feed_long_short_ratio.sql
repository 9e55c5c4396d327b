-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, long_short_ratio
FROM messages
WHERE topic = 'other' AND feed = 'takerLongShortRatio'
