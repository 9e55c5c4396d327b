-- uses: records, last_commits
SELECT group_name, topic, partition_id, committed_offset, end_offset,
    end_offset - committed_offset AS offset_lag,
    CASE WHEN end_offset IS NULL THEN 'no_records' WHEN committed_offset IS NULL THEN 'expired'
        WHEN offset_lag < 0 THEN 'ahead' WHEN committed_offset < start_offset THEN 'data_lost'
        WHEN offset_lag = 0 THEN 'caught_up' ELSE 'behind' END AS status
FROM last_commits LEFT JOIN (
    SELECT topic, partition_id, min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset
    FROM records
    GROUP BY ALL
) USING (topic, partition_id)
