-- uses: messages
SELECT topic, symbol, last_seen, resumed_at, silent_us // 1000 AS silent_ms
FROM (
    SELECT topic, symbol, msg_ts AS last_seen,
        lead(msg_ts) OVER (PARTITION BY topic, symbol ORDER BY msg_ts) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(msg_ts) OVER ())) - epoch_us(msg_ts) AS silent_us
    FROM messages
    WHERE topic <> 'other' AND symbol IS NOT NULL
)
WHERE silent_us > 180000000
