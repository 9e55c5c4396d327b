-- uses: messages
SELECT target, msg_ts::DATE AS msg_date, count(*) AS records, count(DISTINCT symbol) AS symbols,
    count(symbol) FILTER (CASE target
        WHEN 'book_ticker' THEN list_count([bid_price, bid_qty, ask_price, ask_qty]) = 4
        WHEN 'ticker' THEN list_count([close, volume]) = 2
        WHEN 'mark_price' THEN list_count([price, funding_rate]) = 2 AND event_ts IS NOT NULL
        WHEN 'funding_rate' THEN funding_rate IS NOT NULL AND event_ts IS NOT NULL
        WHEN 'liquidation' THEN list_count([o_price, o_quantity]) = 2 AND o_side IS NOT NULL
        WHEN 'open_interest' THEN open_interest IS NOT NULL
        WHEN 'long_short' THEN long_short_ratio IS NOT NULL END) AS complete
FROM (
    SELECT *, CASE feed
        WHEN 'bookTicker' THEN 'book_ticker' WHEN 'ticker' THEN 'ticker'
        WHEN 'miniTicker' THEN 'ticker' WHEN 'markPrice' THEN 'mark_price'
        WHEN 'fundingRate' THEN 'funding_rate' WHEN 'forceOrder' THEN 'liquidation'
        WHEN 'openInterest' THEN 'open_interest' WHEN 'takerLongShortRatio' THEN 'long_short'
        ELSE 'unknown' END AS target
    FROM messages
    WHERE topic = 'other'
)
GROUP BY target, msg_date
