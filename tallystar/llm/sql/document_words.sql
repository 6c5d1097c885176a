-- Every document under a number of its own, with its words and A-Z lower-cased in them.
SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, coalesce(text, '') AS whole,
       regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
       [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS lowered
FROM documents
