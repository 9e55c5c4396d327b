-- uses: trades, candles
SELECT partition_id, msg_offset, symbol, event_ts, price, quantity, notional, side,
    coalesce(own_threshold, 100000) AS threshold
FROM trades LEFT JOIN (
    SELECT symbol, 20 * sum(close * volume) / sum(trades_count) AS own_threshold
    FROM candles
    WHERE trades_count > 0
    GROUP BY symbol
) USING (symbol)
WHERE notional >= threshold
