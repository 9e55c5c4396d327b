-- uses: records, last_commits
SELECT group_name, commit.topic, commit.partition_id, committed_offset,
    committed_offset IS NULL AS is_expired,
    count(msg_offset) AS unread_records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS unread_bytes,
    min(msg_ts) AS oldest_unread_ts,
    min(msg_ts) + INTERVAL 7 DAY AS expires_at
FROM last_commits AS commit LEFT JOIN records
    ON records.topic = commit.topic AND records.partition_id = commit.partition_id
        AND msg_offset >= coalesce(committed_offset, msg_offset)
GROUP BY ALL
