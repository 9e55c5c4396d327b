-- uses: trades
SELECT symbol, date_trunc('hour', event_ts) AS window_start, sum(notional) AS notional,
    count(*) FILTER (is_whale) AS whale_trades, sum(if(is_whale, quantity, 0)) AS whale_volume,
    sum(if(is_whale AND side = 'BUY', notional, 0)) AS whale_buy_notional,
    sum(if(is_whale AND side = 'SELL', notional, 0)) AS whale_sell_notional,
    sum(if(is_whale, notional, 0)) / sum(notional) AS whale_share
FROM (SELECT *, notional >= 100000 AS is_whale FROM trades)
GROUP BY ALL
