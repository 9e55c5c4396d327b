-- uses: messages
SELECT symbol, k_interval AS interval_name, k_start AS window_start, k_close AS close,
    k_volume AS volume, if(k_closed, 'closed', 'in_progress') AS state
FROM messages
WHERE topic = 'kline' AND symbol IS NOT NULL AND k_interval IS NOT NULL AND k_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, k_interval
    ORDER BY k_start DESC, k_closed IS TRUE DESC, msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
