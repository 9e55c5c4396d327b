-- uses: frames
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY received_at, frame_id)::INT AS sample_no,
    frame_id, received_at, coalesce(stream, 'unknown') AS stream, left(frame_text, 500) AS excerpt,
    length(frame_text) > 500 AS is_cut
FROM frames
WHERE doc IS NOT NULL
QUALIFY sample_no <= 10
