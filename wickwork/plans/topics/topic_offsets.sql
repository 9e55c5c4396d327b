-- uses: records
SELECT topic, partition_id, min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset,
    count(*) AS records, end_offset - start_offset - count(*) AS missing_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT msg_key) AS distinct_keys,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM records
GROUP BY topic, partition_id
