-- Every ordered pair of symbols whose correlation is defined.
-- uses: candles
SELECT own.symbol, other.symbol AS peer, corr(own.log_return, other.log_return) AS correlation,
    count(*) AS shared_minutes
FROM candles AS own JOIN candles AS other USING (window_start)
WHERE own.symbol <> other.symbol AND own.log_return IS NOT NULL AND other.log_return IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 30
    AND min(own.log_return) < max(own.log_return) AND min(other.log_return) < max(other.log_return)
