-- uses: candles, intervals
SELECT interval_name, symbol, time_bucket(length, window_start, origin) AS window_start,
    arg_min(open, n) AS open, max(high) AS high, min(low) AS low, arg_max(close, n) AS close,
    sum(volume) AS volume, sum(trades_count)::BIGINT AS trades_count, count(*) AS minutes
FROM candles, intervals
WHERE interval_name IN ('1h', '1d', '1w', '1M')
GROUP BY ALL
