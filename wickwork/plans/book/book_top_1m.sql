-- uses: books
SELECT symbol, window_start,
    max(price) FILTER (live = 'bid') AS best_bid,
    arg_max(quantity, price) FILTER (live = 'bid') AS best_bid_qty,
    min(price) FILTER (live = 'ask') AS best_ask,
    arg_min(quantity, price) FILTER (live = 'ask') AS best_ask_qty,
    count(*) FILTER (live = 'bid') AS bid_levels, count(*) FILTER (live = 'ask') AS ask_levels
FROM books
GROUP BY ALL
