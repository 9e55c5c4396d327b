-- uses: records
SELECT topic, partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
    lag(msg_ts) OVER in_order AS before_ts, msg_ts AS after_ts
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
