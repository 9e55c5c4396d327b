-- uses: records
SELECT commit_id, group_name, topic, partition_id, committed_at, end_offset,
    end_offset - committed_offset AS offset_lag, if(waited < 0, 0, waited // 1000) AS wait_ms
FROM (
    SELECT commit_id, group_name, topic, partition_id, committed_at, committed_offset,
        max(msg_offset) FILTER (msg_ts <= committed_at) + 1 AS end_offset,
        arg_min(epoch_us(committed_at) - epoch_us(msg_ts), msg_offset)
            FILTER (msg_offset >= committed_offset) AS waited
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM group_commits)
        LEFT JOIN records USING (topic, partition_id)
    WHERE committed_offset IS NOT NULL
    GROUP BY ALL
)
