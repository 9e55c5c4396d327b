-- uses: messages
SELECT partition_id, msg_offset,
    if('t' IN sent, date_trunc('second', k_start), TIMESTAMP '1970-01-01') AS window_start,
    if('s' IN sent, k_symbol, '') AS symbol, if('o' IN sent, k_open, 0) AS open,
    if('h' IN sent, k_high, 0) AS high, if('l' IN sent, k_low, 0) AS low,
    if('c' IN sent, k_close, 0) AS close, if('v' IN sent, k_volume, 0) AS volume,
    if('n' IN sent, k_trades, 0) AS trades
FROM (SELECT *, json_keys(doc, '$.data.k') AS sent FROM messages WHERE topic = 'kline' AND k_closed)
