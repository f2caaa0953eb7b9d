SELECT doc_id,
       first_value(doc_id) OVER (equal ORDER BY length(whole) DESC, doc_id) AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept,
       sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id,
           coalesce(text, '') AS whole,
           regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
WINDOW equal AS (PARTITION BY squeezed)
