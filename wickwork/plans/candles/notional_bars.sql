-- uses: trades
SELECT symbol, bar_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count
FROM (
    SELECT *, (coalesce(sum(floor(notional)::HUGEINT) OVER earlier, 0) // 1000000)::BIGINT AS bar_no
    FROM trades
    WINDOW earlier AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
