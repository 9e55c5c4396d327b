-- uses: messages
SELECT topic, partition_id, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN coalesce(len(json_keys(doc, '$.data')), 0) = 0 THEN 'no_data'
        WHEN CASE topic
            WHEN 'trade' THEN event_ts IS NOT NULL AND price > 0 AND quantity > 0
            WHEN 'depth'
                THEN json_type(doc, '$.data.b') = 'ARRAY' AND json_type(doc, '$.data.a') = 'ARRAY'
            WHEN 'kline'
                THEN k_start IS NOT NULL AND list_count([k_open, k_high, k_low, k_close, k_volume]) = 5
            ELSE stream IS NOT NULL END IS NOT TRUE THEN 'bad_fields' END AS reason,
    octet_length(msg_value) AS value_bytes
FROM messages
WHERE reason IS NOT NULL
