-- uses: trades, quotes
FROM (
    SELECT symbol, arg_max(price, n) AS last_price, max(event_ts) AS trade_ts FROM trades GROUP BY ALL
) FULL JOIN (
    SELECT symbol, arg_max(bid_price, n) AS bid_price, arg_max(ask_price, n) AS ask_price,
        max(msg_ts) AS quote_ts
    FROM quotes
    GROUP BY ALL
) USING (symbol) FULL JOIN (
    SELECT symbol, price AS mark_price, funding_rate
    FROM messages
    WHERE topic = 'other' AND feed = 'markPrice' AND symbol IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
) USING (symbol)
