-- uses: trades, last_commits
SELECT symbol, window_start,
    arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
    sum(quantity) AS volume, count(*) AS trades_count,
    count(*) FILTER (committed_offset IS NULL OR msg_offset >= committed_offset) AS unread_trades
FROM trades LEFT JOIN (
    FROM last_commits WHERE group_name = 'candles-1m' AND topic = 'trade'
) USING (partition_id)
GROUP BY symbol, window_start
HAVING unread_trades > 0
