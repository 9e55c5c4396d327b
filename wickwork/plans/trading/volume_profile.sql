-- uses: trades
SELECT symbol, trade_date, count(*) AS price_levels,
    first(price ORDER BY volume DESC, price) AS busiest_price, max(volume)::DOUBLE AS busiest_volume,
    min(price) FILTER (100 * so_far >= 15 * total) AS band_low,
    min(price) FILTER (100 * so_far >= 50 * total) AS median_price,
    min(price) FILTER (100 * so_far >= 85 * total) AS band_high
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, trade_date ORDER BY price) AS so_far,
        sum(volume) OVER (PARTITION BY symbol, trade_date) AS total
    FROM (
        SELECT symbol, event_ts::DATE AS trade_date, price, sum(quantity::DECIMAL(34, 8)) AS volume
        FROM trades
        GROUP BY ALL
    )
)
GROUP BY ALL
