-- uses: messages
SELECT partition_id, msg_offset, date_trunc('second', k_start) AS window_start, symbol,
    k_open AS open, k_high AS high, k_low AS low, k_close AS close, k_volume AS volume,
    k_trades AS trades, k_closed AS is_candle_closed
FROM messages
WHERE topic = 'kline'
