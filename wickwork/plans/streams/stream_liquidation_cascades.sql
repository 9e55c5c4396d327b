-- uses: liquidations
WITH marked AS (
    SELECT *,
        msg_ts > lag(msg_ts) OVER (PARTITION BY symbol ORDER BY msg_ts) + INTERVAL 30 SECONDS AS opens
    FROM liquidations
)
SELECT symbol, min(msg_ts) AS start_ts, max(msg_ts) AS end_ts, count(*) AS liquidations,
    sum(notional) AS notional, sum(if(side = 'SELL', notional, 0)) AS sell_notional,
    min(price) AS low, max(price) AS high
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY symbol ORDER BY msg_ts) AS burst FROM marked)
GROUP BY symbol, burst
HAVING count(*) >= 3
