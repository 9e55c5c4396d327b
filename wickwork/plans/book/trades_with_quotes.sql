-- uses: trades, quotes
SELECT partition_id, msg_offset, trades.symbol, event_ts, price, quotes.msg_ts AS quote_ts,
    bid_price, ask_price, 20000 * abs(price - mid) / mid AS effective_spread_bps
FROM trades LEFT JOIN quotes ON quotes.symbol = trades.symbol
    AND quotes.msg_ts BETWEEN event_ts - INTERVAL 60 SECONDS AND event_ts
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY quotes.n DESC) = 1
