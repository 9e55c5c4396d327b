-- uses: frames
SELECT run_id, stream, subscription, count(frame_id) AS frames, min(received_at) AS first_at,
    max(received_at) AS last_at, count(frame_id) = 0 AS silent
FROM (
    SELECT run_id, unnest(list_distinct(names)) AS stream, array_to_string(names, '/') AS subscription
    FROM (
        SELECT run_id, [lower(symbol) || '@' || feed FOR feed IN feeds IF feed IS NOT NULL] AS names
        FROM collector_runs
    )
) LEFT JOIN frames USING (run_id, stream)
GROUP BY ALL
