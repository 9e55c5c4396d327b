-- uses: trades
SELECT symbol, window_start,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count
FROM trades
GROUP BY ALL
