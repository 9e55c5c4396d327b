-- uses: records
WITH pieces AS (
    SELECT topic, partition_id, msg_offset, coalesce(msg_offset >= min(msg_offset)
        FILTER (msg_ts >= '2024-03-01 00:02:00') OVER (PARTITION BY topic, partition_id), false) AS is_later
    FROM records
), phases AS (
    SELECT 'stopped' AS phase, *, is_later AS is_unread FROM pieces
    UNION ALL
    SELECT 'resumed', *, false FROM pieces
)
SELECT phase, if(topic = 'trade', 'preprocess', topic) AS group_name, topic, partition_id,
    max(msg_offset) FILTER (NOT is_unread) + 1 AS committed_offset, max(msg_offset) + 1 AS end_offset,
    end_offset - committed_offset AS offset_lag, count(*) FILTER (is_unread) AS unread_records
FROM phases
WHERE topic <> 'other'
GROUP BY phase, topic, partition_id
