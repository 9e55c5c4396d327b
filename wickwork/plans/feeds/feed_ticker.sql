-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, feed, close, change_pct, volume
FROM messages
WHERE topic = 'other' AND feed IN ('ticker', 'miniTicker')
