-- Changed price levels; `n` numbers them in order.
-- uses: messages
SELECT symbol, side, msg_ts, date_trunc('minute', msg_ts) AS window_start,
    amounts[1] AS price, amounts[2] AS quantity,
    row_number() OVER (ORDER BY msg_ts, partition_id, msg_offset, entry_no) AS n
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(item, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(item AS DOUBLE)) THEN try_cast(item AS DOUBLE) END
        FOR item IN [entry ->> '$[0]', entry ->> '$[1]']] AS amounts
    FROM (
        SELECT * EXCLUDE (entries), unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no
        FROM (
            SELECT symbol, msg_ts, partition_id, msg_offset, unnest(['bid', 'ask']) AS side,
                unnest([doc -> '$.data.b[*]', doc -> '$.data.a[*]']) AS entries
            FROM messages
            WHERE topic = 'depth' AND symbol IS NOT NULL
        )
    )
)
WHERE amounts[1] > 0 AND amounts[2] >= 0
