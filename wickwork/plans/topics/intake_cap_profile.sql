-- uses: records
WITH RECURSIVE arrivals AS (
    SELECT topic, minute, count(*) AS arrived,
        row_number() OVER in_order AS n,
        coalesce(date_diff('minute', lag(minute) OVER in_order, minute) - 1, 0) AS silent_minutes
    FROM (SELECT topic, date_trunc('minute', msg_ts) AS minute FROM records)
    GROUP BY topic, minute
    WINDOW in_order AS (PARTITION BY topic ORDER BY minute)
), queue AS (
    SELECT topic, unnest([100, 1000, 10000, 100000, 1000000]) AS intake_cap,
        0::BIGINT AS n, 0::BIGINT AS arrived, 0::BIGINT AS waiting
    FROM arrivals
    WHERE n = 1
    UNION ALL
    SELECT topic, intake_cap, next.n, next.arrived,
        greatest(greatest(waiting - intake_cap * silent_minutes, 0) + next.arrived - intake_cap, 0)
    FROM queue JOIN arrivals AS next USING (topic)
    WHERE next.n = queue.n + 1
)
SELECT topic, intake_cap, count(*) AS busy_batches, max(arrived) AS peak_arrivals,
    count(*) FILTER (waiting > 0) AS batches_behind, max(waiting) AS max_backlog,
    ceil(max(waiting) / intake_cap)::BIGINT AS max_delay_batches
FROM queue
WHERE n > 0
GROUP BY topic, intake_cap
