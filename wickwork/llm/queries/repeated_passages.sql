WITH words AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place,
        is_whole AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), judged AS (
    SELECT *, bool_or(is_later) OVER (in_order ROWS 19 PRECEDING) AS is_removed,
        bool_or(is_later) OVER (in_order ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM repeats
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256,
    count(*) FILTER (is_removed AND follows_cut IS NOT true)::INT AS n_intervals
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
