-- Bytes are cut into UTF-8 sequences, and U+FFFD stands for each one that does not decode.
-- uses: records
SELECT topic, peek_no, partition_id, msg_offset, msg_ts,
    list_reduce([
        coalesce(try(decode(unhex(sequence))), chr(65533))
        FOR sequence IN regexp_extract_all(
            hex(COLUMNS('^msg_(key|value)$')),
            '[CD].[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..')
    ], lambda text, letter: text || letter, '') AS '\1_text'
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY topic ORDER BY partition_id, msg_offset)::INT AS peek_no
    FROM records
    QUALIFY peek_no <= 10
)
