-- uses: books, quotes
WITH tops AS (
    SELECT symbol, window_start, max(price) FILTER (live = 'bid') AS bid,
        min(price) FILTER (live = 'ask') AS ask
    FROM books
    GROUP BY ALL
), last_quotes AS (
    SELECT symbol, date_trunc('minute', msg_ts) AS window_start,
        arg_max(bid_price, n) AS quoted_bid, arg_max(ask_price, n) AS quoted_ask
    FROM quotes
    GROUP BY ALL
)
SELECT symbol, window_start::DATE AS trade_date, count(*) AS minutes,
    count(*) FILTER (bid = quoted_bid AND ask = quoted_ask) AS agreeing,
    count(*) FILTER (bid > quoted_bid OR ask < quoted_ask) AS better_than_quoted,
    count(*) FILTER (bid > ask) AS crossed
FROM tops JOIN last_quotes USING (symbol, window_start)
GROUP BY ALL
