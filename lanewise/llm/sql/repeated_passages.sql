-- What each document loses to windows of 50 words that an earlier one has, from all windows spelled out.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number,
           unnest([array_to_string(words[n + 1:n + 50], ' ') FOR n IN range(len(words) - 49)]) AS passage
    FROM split
), judged AS (
    SELECT doc_id, word, number,
           passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS opens_repeat
    FROM numbered
), covered AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY number ROWS 49 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
