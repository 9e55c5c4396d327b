-- uses: trades
SELECT symbol, window_start - to_minutes(minutes_back) AS window_start, max(price) AS high,
    min(price) AS low, sum(notional) / sum(quantity) AS vwap, count(*) AS trades_count,
    max(price) / min(price) >= 1.01::DOUBLE AS is_alert
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM trades)
GROUP BY ALL
