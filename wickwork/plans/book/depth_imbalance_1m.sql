-- uses: levels
SELECT symbol, window_start,
    count(*) FILTER (side = 'bid' AND quantity > 0) AS bid_updates,
    count(*) FILTER (side = 'ask' AND quantity > 0) AS ask_updates,
    count(*) FILTER (side = 'bid' AND quantity = 0) AS bid_removals,
    count(*) FILTER (side = 'ask' AND quantity = 0) AS ask_removals,
    sum(if(side = 'bid', price * quantity, 0)) AS bid_notional,
    sum(if(side = 'ask', price * quantity, 0)) AS ask_notional,
    bid_notional / nullif(bid_notional + ask_notional, 0) AS bid_share
FROM levels
GROUP BY symbol, window_start
