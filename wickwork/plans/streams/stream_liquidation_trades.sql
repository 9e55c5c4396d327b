-- uses: liquidations, trades
SELECT forced.partition_id, forced.msg_offset, forced.symbol, forced.msg_ts, forced.price,
    count(n) AS trades_count, coalesce(sum(quantity), 0) AS volume, min(trades.price) AS low,
    max(trades.price) AS high
FROM liquidations AS forced LEFT JOIN trades ON trades.symbol = forced.symbol
    AND event_ts >= forced.msg_ts AND event_ts < forced.msg_ts + INTERVAL 10 SECONDS
GROUP BY ALL
