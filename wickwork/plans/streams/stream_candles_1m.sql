-- uses: messages
SELECT date_trunc('minute', event_ts) AS window_start, symbol,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count
FROM (
    SELECT *, row_number() OVER (ORDER BY event_ts, partition_id, msg_offset) AS n
    FROM messages
    WHERE topic = 'trade' AND event_ts IS NOT NULL
)
GROUP BY ALL
