-- uses: records
SELECT topic, date_trunc('second', msg_ts) AS second_start, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    (sum(count(*)) OVER (PARTITION BY topic ORDER BY second_start))::BIGINT AS total_messages
FROM records
GROUP BY topic, second_start
