-- uses: trades
WITH timely AS (FROM trades WHERE abs(epoch_us(event_ts) - epoch_us(msg_ts)) <= 120000000)
SELECT symbol, window_start,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count
FROM timely
WHERE window_start + INTERVAL 6 MINUTES <= (SELECT max(event_ts) FROM timely)
GROUP BY ALL
