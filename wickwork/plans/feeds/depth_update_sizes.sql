-- uses: messages
SELECT partition_id, msg_offset, symbol, msg_ts, sizes[1] AS bid_levels, sizes[2] AS ask_levels
FROM (
    SELECT *, [
        CASE WHEN json_type(side) = 'ARRAY' THEN json_array_length(side)::INT
            WHEN side IS NULL AND coalesce(json_type(doc, '$.data'), 'OBJECT') = 'OBJECT' THEN 0 END
        FOR side IN [doc -> '$.data.b', doc -> '$.data.a']] AS sizes
    FROM messages
    WHERE topic = 'depth' AND feed = 'depth'
)
