WITH document_words AS (
    SELECT doc_id, regexp_extract_all({{lowered_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all({{lowered_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, words[start:start + 9] AS passage
    FROM item_words, generate_series(1, greatest(len(words) - 9, 1)) AS starts (start)
    WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, unnest([{'start': start, 'passage': words[start:start + size - 1]}
                           FOR start IN generate_series(1, len(words) - size + 1)], max_depth := 2)
    FROM document_words, (SELECT DISTINCT len(passage) AS size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(passage))) AS word
    FROM stretches JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
