-- Usable forced orders.
-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, o_side AS side, o_price AS price,
    o_price * o_quantity AS notional
FROM messages
WHERE topic = 'other' AND feed = 'forceOrder' AND symbol IS NOT NULL
    AND o_price > 0 AND o_quantity > 0
