SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(normalised) AS text_sha256,
       coalesce(2 * keep_id <= min(doc_id) OVER () + max(doc_id) OVER (), false) AS in_history
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW same AS (PARTITION BY normalised)
