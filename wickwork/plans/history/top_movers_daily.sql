-- uses: candles
SELECT trade_date, if(change_pct > 0, 'gainers', 'losers') AS board,
    row_number() OVER (
        PARTITION BY trade_date, board ORDER BY abs(change_pct) DESC, symbol)::INT AS place,
    symbol, open, close, change_pct, turnover
FROM (
    SELECT *, 100 * (close - open) / open AS change_pct
    FROM (
        SELECT symbol, window_start::DATE AS trade_date, arg_min(open, n) AS open,
            arg_max(close, n) AS close, sum(close * volume) AS turnover
        FROM candles
        GROUP BY ALL
    )
)
WHERE change_pct <> 0
QUALIFY place <= 5
