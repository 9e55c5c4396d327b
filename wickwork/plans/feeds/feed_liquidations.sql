-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, o_side AS side, o_quantity AS quantity,
    o_price AS price
FROM messages
WHERE topic = 'other' AND feed = 'forceOrder'
