-- Candles in every interval, each straight from the trades.
-- uses: trades, intervals
SELECT interval_name, symbol, time_bucket(length, event_ts, origin) AS window_start,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count
FROM (SELECT * EXCLUDE (window_start) FROM trades), intervals
GROUP BY ALL
