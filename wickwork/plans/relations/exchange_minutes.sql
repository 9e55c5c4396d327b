-- The exchange's last closing message for each minute candle.
-- uses: messages
SELECT symbol, k_start AS window_start, k_open AS ex_open, k_high AS ex_high, k_low AS ex_low,
    k_close AS ex_close, k_volume AS ex_volume, k_trades AS ex_trades, true AS on_exchange
FROM messages
WHERE topic = 'kline' AND symbol IS NOT NULL AND k_start IS NOT NULL AND k_closed AND k_interval = '1m'
QUALIFY row_number() OVER (
    PARTITION BY symbol, k_start ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
