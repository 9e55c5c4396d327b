SELECT symbol, make_timestamp(epoch_us(window_start)) AS window_start,
    open_price, high_price, low_price, close_price, volume, trades_count, batch_id,
    count(DISTINCT batch_id) OVER candle AS versions, count(*) OVER candle AS stored_rows,
    (symbol IS NOT NULL AND low_price > 0 AND isfinite(high_price) AND volume > 0 AND isfinite(volume)
        AND open_price BETWEEN low_price AND high_price
        AND close_price BETWEEN low_price AND high_price) IS TRUE AS is_sound
FROM candle_history
WINDOW candle AS (PARTITION BY symbol, window_start)
QUALIFY row_number() OVER (candle ORDER BY batch_id DESC) = 1
