-- Each step finds the next bar's last trade, given the last trade of the bar before.
-- uses: trades
WITH RECURSIVE cuts AS (
    SELECT DISTINCT symbol, 0::BIGINT AS bars, 0::BIGINT AS last_n FROM trades
    UNION ALL
    SELECT symbol, bars + 1, min(n)
    FROM (
        SELECT symbol, bars, n, max(price) OVER so_far / min(price) OVER so_far AS ratio
        FROM cuts JOIN trades USING (symbol)
        WHERE n > last_n
        WINDOW so_far AS (PARTITION BY symbol ORDER BY n)
    )
    WHERE ratio >= 1.005::DOUBLE
    GROUP BY ALL
)
SELECT trades.symbol, bars + 1 AS bar_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count,
    max(price) / min(price) >= 1.005::DOUBLE AS is_complete
FROM trades ASOF JOIN cuts ON trades.symbol = cuts.symbol AND n > last_n
GROUP BY ALL
