-- uses: trades
SELECT symbol, window_start, volume, turnover / volume AS vwap, buy_volume, sell_volume,
    sum(turnover) OVER day_so_far / sum(volume) OVER day_so_far AS day_vwap,
    sum(buy_volume) OVER day_so_far AS day_buy_volume,
    sum(sell_volume) OVER day_so_far AS day_sell_volume
FROM (
    SELECT symbol, window_start, sum(quantity) AS volume, sum(notional) AS turnover,
        sum(if(side = 'BUY', quantity, 0)) AS buy_volume,
        sum(if(side = 'SELL', quantity, 0)) AS sell_volume
    FROM trades
    GROUP BY ALL
)
WINDOW day_so_far AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)
