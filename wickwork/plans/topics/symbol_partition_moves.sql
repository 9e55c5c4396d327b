-- uses: records
WITH stays AS (
    SELECT topic, try(decode(msg_key)) AS symbol, partition_id, min(msg_ts) AS first_seen,
        max(msg_ts) AS last_seen, count(*) AS records
    FROM records
    GROUP BY ALL
    HAVING symbol IS NOT NULL
)
SELECT topic, symbol, (row_number() OVER in_order)::INT AS move_no, partition_id, first_seen,
    last_seen, records,
    coalesce(first_seen <= max(last_seen) OVER (
        in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_overlap
FROM stays
WINDOW in_order AS (PARTITION BY topic, symbol ORDER BY first_seen, partition_id)
QUALIFY count(*) OVER (PARTITION BY topic, symbol) > 1
