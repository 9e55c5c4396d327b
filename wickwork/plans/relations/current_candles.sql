-- The newest stored version of every candle that has a symbol.
SELECT symbol, make_timestamp(epoch_us(window_start)) AS window_start, open_price AS open,
    high_price AS high, low_price AS low, close_price AS close, volume, trades_count
FROM candle_history
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC) = 1
