-- uses: messages
SELECT job, phase, if(phase = 'idle', 0, records) AS records_read, output_rows
FROM (
    SELECT 'depth' AS job, count(*) AS records, count(*) AS output_rows FROM depth_topic
    UNION ALL
    SELECT 'kline', count(*), count(*) FROM kline_topic
    UNION ALL
    SELECT 'preprocess', count(*),
        count(DISTINCT (symbol, date_trunc('minute', event_ts))) FILTER (event_ts IS NOT NULL)
    FROM messages
    WHERE topic = 'trade'
), unnest(['resumed', 'idle', 'clean']) AS phases(phase)
