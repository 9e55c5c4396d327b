-- uses: correlations
WITH RECURSIVE links AS (
    SELECT symbol, peer FROM correlations WHERE correlation >= 0.6
), reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM candles
    UNION
    SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS links
FROM reached
GROUP BY symbol
