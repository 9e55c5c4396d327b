-- Usable stored candles with their one-minute log return; `n` numbers each symbol's in order.
-- uses: current_candles
SELECT *, row_number() OVER in_order AS n,
    ln(close / max(close) OVER (
        in_order RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )) AS log_return
FROM current_candles
WHERE len([x FOR x IN [open, high, low, close, volume] IF x > 0 AND isfinite(x)]) = 5
WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start)
