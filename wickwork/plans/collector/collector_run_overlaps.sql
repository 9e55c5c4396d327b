WITH subscriptions AS (
    SELECT run_id, epoch_us(started_at) AS started,
        epoch_us(coalesce(ended_at, last_frame_at, started_at)) AS ended,
        unnest(list_distinct([lower(symbol) || '@' || feed FOR feed IN feeds])) AS stream
    FROM collector_runs LEFT JOIN (
        SELECT run_id, max(received_at) AS last_frame_at FROM socket_frames GROUP BY run_id
    ) USING (run_id)
)
SELECT later.run_id, arg_max(earlier.run_id, (earlier.ended, earlier.run_id)) AS earlier_run_id,
    stream, make_timestamp(later.started) AS started_at,
    max(least(earlier.ended, later.ended) - later.started) / 1e6 AS overlap_s
FROM subscriptions AS later JOIN subscriptions AS earlier USING (stream)
WHERE (earlier.started, earlier.run_id) < (later.started, later.run_id)
GROUP BY ALL
HAVING overlap_s > 0
