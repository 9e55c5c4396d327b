-- uses: candles
WITH signals AS (
    SELECT *,
        avg(close) OVER (strategy ROWS fast_length - 1 PRECEDING)
            - avg(close) OVER (strategy ROWS slow_length - 1 PRECEDING) AS gap,
        if(n >= slow_length AND abs(gap) > 1e-9 * close, sign(gap), 0) AS signal
    FROM candles, unnest([5, 10, 20]) AS fast(fast_length), unnest([30, 60, 120]) AS slow(slow_length)
    WINDOW strategy AS (PARTITION BY symbol, fast_length, slow_length ORDER BY n)
), earnings AS (
    SELECT *, lag(signal, 1, 0) OVER strategy AS held,
        abs(held - lag(signal, 2, 0) OVER strategy) AS traded,
        held * (coalesce(lead(open) OVER strategy, close) / open - 1) - 0.0004 * traded AS earned
    FROM signals
    WINDOW strategy AS (PARTITION BY symbol, fast_length, slow_length ORDER BY n)
), results AS (
    SELECT symbol, fast_length, slow_length,
        coalesce(sum(earned) FILTER (window_start < '2024-02-10'), 0) AS train_return,
        coalesce(sum(earned) FILTER (window_start >= '2024-02-10'), 0) AS test_return,
        count(*) FILTER (traded > 0) AS position_changes
    FROM earnings
    GROUP BY ALL
)
SELECT * EXCLUDE (is_best),
    row_number() OVER (PARTITION BY symbol ORDER BY is_best DESC, fast_length, slow_length) = 1 AS chosen
FROM (SELECT *, train_return >= max(train_return) OVER (PARTITION BY symbol) - 1e-9 AS is_best FROM results)
