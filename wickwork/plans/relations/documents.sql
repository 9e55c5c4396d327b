-- Records with `doc`, their value if it is one whole JSON object.
-- uses: records
SELECT * EXCLUDE (body),
    CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body::JSON END END AS doc
FROM (SELECT *, try(decode(msg_value)) AS body FROM records)
