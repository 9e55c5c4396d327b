-- uses: quotes
WITH standing AS (
    SELECT *, least(lead(msg_ts) OVER (PARTITION BY symbol ORDER BY n), msg_ts + INTERVAL 60 SECONDS)
        AS stands_until
    FROM quotes
), pieces AS (
    SELECT *, epoch_us(least(stands_until, window_start + INTERVAL 1 MINUTE))
        - epoch_us(greatest(msg_ts, window_start)) AS stood
    FROM (
        SELECT *, date_trunc('minute', msg_ts) + to_minutes(unnest([0, 1])) AS window_start
        FROM standing
    )
)
SELECT symbol, window_start, sum(stood) / 1e6 AS covered_s, sum(mid * stood) / sum(stood) AS avg_mid,
    sum(10000 * (ask_price - bid_price) / mid * stood) / sum(stood) AS avg_spread_bps
FROM pieces
WHERE stood > 0
GROUP BY ALL
