-- uses: compared
WITH without_retries AS (
    SELECT symbol, window_start, arg_max(price, n) AS single_close, sum(quantity) AS single_volume
    FROM (FROM trades QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY n) = 1)
    GROUP BY ALL
)
SELECT symbol, window_start::DATE AS trade_date,
    CASE WHEN status = 'only_exchange' AND ex_volume = 0 THEN 'quiet'
        WHEN status <> 'mismatch' THEN status
        WHEN NOT list_has_any(differences, ['open', 'high', 'low'])
            AND abs(single_close - ex_close) <= 1e-9 * greatest(1, abs(ex_close))
            AND abs(single_volume - ex_volume) <= 1e-9 * greatest(1, abs(ex_volume)) THEN 'retries'
        WHEN ex_volume - single_volume > 1e-9 * greatest(1, abs(ex_volume)) THEN 'missed_trades'
        ELSE 'other' END AS cause,
    count(*) AS candles
FROM compared LEFT JOIN without_retries USING (symbol, window_start)
GROUP BY ALL
