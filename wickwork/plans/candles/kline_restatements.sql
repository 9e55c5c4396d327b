-- uses: messages
WITH statements AS (
    SELECT symbol, k_interval AS interval_name, k_start AS window_start, msg_ts,
        [k_open, k_high, k_low, k_close, k_volume] AS new, min((partition_id, msg_offset)) AS record
    FROM messages
    WHERE topic = 'kline' AND k_closed
        AND symbol IS NOT NULL AND k_interval IS NOT NULL AND k_start IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(msg_ts) OVER in_order AS stated_at, lag(new) OVER in_order AS old
    FROM statements
    WINDOW in_order AS (PARTITION BY symbol, interval_name, window_start ORDER BY msg_ts, record)
)
SELECT symbol, interval_name, window_start, stated_at, msg_ts AS restated_at,
    array_to_string([['open', 'high', 'low', 'close', 'volume'][place] FOR place IN range(1, 6)
        IF old[place] IS DISTINCT FROM new[place]], ',') AS changed,
    old[1] AS old_open, old[2] AS old_high, old[3] AS old_low, old[4] AS old_close,
    old[5] AS old_volume,
    new[1] AS open, new[2] AS high, new[3] AS low, new[4] AS close, new[5] AS volume
FROM pairs
WHERE old IS NOT NULL AND changed <> ''
