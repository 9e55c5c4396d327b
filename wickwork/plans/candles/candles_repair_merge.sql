-- uses: compared
WITH judged AS (
    SELECT *, len([x FOR x IN [ex_open, ex_high, ex_low, ex_close, ex_volume] IF x > 0]) = 5 AS is_used
    FROM compared
)
SELECT symbol, window_start, open, high, low, close, volume, 'unverified' AS outcome
FROM judged
WHERE NOT is_used AND trades_count IS NOT NULL
UNION ALL
SELECT symbol, window_start, ex_open, ex_high, ex_low, ex_close, ex_volume,
    CASE status WHEN 'only_exchange' THEN 'inserted' WHEN 'match' THEN 'confirmed' ELSE 'corrected' END
FROM judged
WHERE is_used
