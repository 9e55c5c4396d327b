-- uses: messages
WITH members AS (
    SELECT topic, partition_id, msg_offset, msg_ts, feed, member.key AS field_path, member.value
    FROM (FROM messages WHERE json_type(doc, '$.data') = 'OBJECT'),
        json_each(doc, '$.data') AS member
), fields AS (
    FROM members
    UNION ALL
    SELECT topic, partition_id, msg_offset, msg_ts, feed, field_path || '.' || child.key, child.value
    FROM (FROM members WHERE json_type(value) = 'OBJECT') AS parent, json_each(parent.value) AS child
)
SELECT topic, coalesce(feed, 'unknown') AS feed, field_path,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value)) END AS json_type,
    count(DISTINCT (partition_id, msg_offset)) AS records,
    min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM fields
GROUP BY ALL
