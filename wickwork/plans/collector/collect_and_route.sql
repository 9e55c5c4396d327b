-- uses: frames
SELECT frame_id,
    CASE WHEN contains(name, 'depth') THEN 'depth'
        WHEN contains(name, 'trade') OR contains(name, 'aggTrade') THEN 'trade'
        WHEN contains(name, 'kline') THEN 'kline' ELSE 'other' END AS topic,
    upper(symbol) AS msg_key, name AS stream, epoch_us(received_at) // 1000 AS ts,
    json_object('symbol', msg_key, 'stream', name, 'data', coalesce(doc -> '$.data', '{}'::JSON),
        'ts', ts)::VARCHAR AS envelope
FROM (SELECT *, coalesce(stream, 'unknown') AS name FROM frames) JOIN collector_runs USING (run_id)
WHERE doc IS NOT NULL AND coalesce(json_type(doc, '$.stream'), 'VARCHAR') = 'VARCHAR'
