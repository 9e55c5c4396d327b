WITH RECURSIVE numbered AS (
    SELECT frame_id, run_id, epoch_us(received_at) AS micros,
        row_number() OVER (PARTITION BY run_id ORDER BY received_at, frame_id) AS n
    FROM socket_frames
), reports AS (
    SELECT run_id, 0::BIGINT AS n, epoch_us(started_at) AS micros, NULL::BIGINT AS messages,
        NULL::BIGINT AS elapsed
    FROM collector_runs
    UNION ALL
    SELECT run_id, min(frame.n), min(frame.micros), min(frame.n) - report.n,
        min(frame.micros) - report.micros
    FROM reports AS report JOIN numbered AS frame USING (run_id)
    WHERE frame.micros >= report.micros + 1000000
    GROUP BY run_id, report.n, report.micros
)
SELECT frame_id, run_id, make_timestamp(reports.micros) AS reported_at, messages,
    messages / (elapsed / 1e6) AS rate, n AS total_messages
FROM reports JOIN numbered USING (run_id, n)
