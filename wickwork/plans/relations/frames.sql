-- Socket frames with `doc`, their text if it is one whole JSON object, and its stream.
SELECT *, CASE json_type(doc, '$.stream') WHEN 'VARCHAR' THEN doc ->> '$.stream' END AS stream
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN json_valid(frame_text)
            THEN CASE json_type(frame_text) WHEN 'OBJECT' THEN frame_text::JSON END END AS doc
    FROM socket_frames
)
