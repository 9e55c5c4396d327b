-- uses: records
SELECT topic, msg_ts::DATE AS msg_date, partition_id, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (msg_ts >= TIMESTAMP '2024-03-01 00:02:00') AS added_by_second_run
FROM records
GROUP BY ALL
