-- uses: candles
WITH RECURSIVE moves AS (
    SELECT symbol, n, greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
        greatest(high, previous) - least(low, previous) AS atr
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY n) AS previous FROM candles)
    WHERE n > 1
), smoothed AS (
    SELECT symbol, max(n) AS n, avg(gain) AS gain, avg(loss) AS loss, avg(atr) AS atr
    FROM moves
    WHERE n <= 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT moves.symbol, moves.n, (13 * smoothed.gain + moves.gain) / 14,
        (13 * smoothed.loss + moves.loss) / 14, (13 * smoothed.atr + moves.atr) / 14
    FROM smoothed JOIN moves ON moves.symbol = smoothed.symbol AND moves.n = smoothed.n + 1
)
SELECT symbol, window_start, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi, atr
FROM candles LEFT JOIN smoothed USING (symbol, n)
