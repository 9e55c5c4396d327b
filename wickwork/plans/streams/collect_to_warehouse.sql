-- uses: frames
WITH texts AS (
    SELECT frame_id, received_at, upper(symbol) AS symbol,
        CASE WHEN contains(stream, 'depth') THEN 'depth'
            WHEN contains(stream, 'trade') OR contains(stream, 'aggTrade') THEN 'trade'
            WHEN contains(stream, 'kline') THEN 'kline' END AS topic,
        doc ->> '$.data.p' AS number_price, doc ->> '$.data.q' AS number_quantity,
        doc ->> '$.data.k.c' AS number_ex_close,
        doc ->> '$.data.T' AS time_event_ts, doc ->> '$.data.k.t' AS time_k_start,
        doc ->> '$.data.k.i' AS k_interval,
        CASE json_type(doc, '$.data.k.x') WHEN 'BOOLEAN' THEN (doc ->> '$.data.k.x') = 'true' END
            AS ex_closed
    FROM frames JOIN collector_runs USING (run_id)
), typed AS (
    SELECT frame_id, received_at, symbol, topic, k_interval, ex_closed,
        CASE WHEN regexp_full_match(COLUMNS('^number_(.*)'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(COLUMNS('^number_(.*)') AS DOUBLE))
            THEN try_cast(COLUMNS('^number_(.*)') AS DOUBLE) END AS '\1',
        CASE WHEN regexp_full_match(COLUMNS('^time_(.*)'), '\d+')
                AND try_cast(COLUMNS('^time_(.*)') AS BIGINT) < epoch_ms(TIMESTAMP '2100-01-01')
            THEN epoch_ms(try_cast(COLUMNS('^time_(.*)') AS BIGINT)) END AS '\1'
    FROM texts
), ours AS (
    SELECT symbol, date_trunc('minute', event_ts) AS window_start,
        arg_min(price, (event_ts, frame_id)) AS open, max(price) AS high, min(price) AS low,
        arg_max(price, (event_ts, frame_id)) AS close, sum(quantity) AS volume, count(*) AS trades_count
    FROM typed
    WHERE topic = 'trade' AND event_ts IS NOT NULL AND price > 0 AND quantity > 0
    GROUP BY ALL
), theirs AS (
    SELECT symbol, k_start AS window_start, ex_close, ex_closed
    FROM typed
    WHERE topic = 'kline' AND k_interval = '1m'
    QUALIFY row_number() OVER (PARTITION BY symbol, k_start ORDER BY received_at DESC, frame_id DESC) = 1
)
FROM ours LEFT JOIN theirs USING (symbol, window_start)
