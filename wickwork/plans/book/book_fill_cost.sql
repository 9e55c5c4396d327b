-- uses: books
WITH ladders AS (
    SELECT *, coalesce(sum(price * quantity) OVER better, 0) AS ahead,
        coalesce(first(price) OVER better, price) AS best_price
    FROM books
    WINDOW better AS (
        PARTITION BY symbol, window_start, live ORDER BY if(side = 'ask', price, -price)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fills AS (
    SELECT active.*, orders.side, order_notional, price, best_price,
        if(price IS NULL, NULL, least(price * quantity, order_notional - ahead)) AS taken
    FROM (SELECT DISTINCT symbol, window_start FROM books) AS active
        CROSS JOIN (VALUES ('BUY', 'ask'), ('SELL', 'bid')) AS orders(side, taken_side)
        CROSS JOIN unnest([10000, 100000, 1000000]::BIGINT[]) AS sizes(order_notional)
        LEFT JOIN ladders ON ladders.symbol = active.symbol
            AND ladders.window_start = active.window_start
            AND live = taken_side AND ahead < order_notional
)
SELECT symbol, window_start, side, order_notional, coalesce(sum(taken), 0) AS filled_notional,
    sum(taken) / sum(taken / price) AS avg_price,
    10000 * abs(avg_price / max(best_price) - 1) AS slippage_bps
FROM fills
GROUP BY symbol, window_start, side, order_notional
