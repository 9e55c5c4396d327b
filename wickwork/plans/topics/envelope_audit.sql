-- uses: messages
SELECT topic, msg_ts::DATE AS msg_date, count(*) AS envelopes,
    count(*) FILTER (msg_key IS DISTINCT FROM encode(symbol)) AS wrong_key,
    count(*) FILTER (symbol <> upper(symbol)) AS not_upper,
    count(*) FILTER (NOT starts_with(stream, lower(symbol) || '@')) AS wrong_stream,
    count(*) FILTER (topic <> CASE WHEN contains(feed, 'depth') THEN 'depth'
        WHEN contains(feed, 'trade') OR contains(feed, 'aggTrade') THEN 'trade'
        WHEN contains(feed, 'kline') THEN 'kline' ELSE 'other' END) AS misrouted,
    count(*) FILTER (copy_no > 1) AS retries
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY topic, partition_id, msg_value ORDER BY msg_offset) AS copy_no
    FROM messages
    WHERE symbol IS NOT NULL AND stream IS NOT NULL
)
GROUP BY ALL
