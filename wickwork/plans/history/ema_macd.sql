-- uses: candles
WITH RECURSIVE averages AS (
    SELECT symbol, n, window_start, close, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd_signal
    FROM candles
    WHERE n = 1
    UNION ALL
    SELECT candle.symbol, candle.n, candle.window_start, candle.close,
        ema_12 + 2 / 13 * (candle.close - ema_12) AS fast,
        ema_26 + 2 / 27 * (candle.close - ema_26) AS slow,
        macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM averages JOIN candles AS candle ON candle.symbol = averages.symbol AND candle.n = averages.n + 1
)
SELECT symbol, window_start, close, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal
FROM averages
