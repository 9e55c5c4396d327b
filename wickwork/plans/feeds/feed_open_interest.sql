-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, open_interest,
    if(symbol IS NULL, NULL, lag(open_interest IGNORE NULLS) OVER (
        PARTITION BY symbol ORDER BY msg_ts, partition_id, msg_offset)) AS previous_interest
FROM messages
WHERE topic = 'other' AND feed = 'openInterest'
