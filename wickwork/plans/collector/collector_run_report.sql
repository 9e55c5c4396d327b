-- uses: frames
SELECT run_id, upper(symbol) AS symbol, count(frame_id) AS total_messages,
    count(frame_id) - count(doc) AS bad_frames,
    coalesce(coalesce(epoch_us(ended_at), epoch_us(max(received_at))) - epoch_us(started_at), 0) / 1e6
        AS duration_s,
    if(duration_s > 0, total_messages / duration_s, 0) AS avg_rate
FROM collector_runs LEFT JOIN frames USING (run_id)
GROUP BY run_id, symbol, started_at, ended_at
