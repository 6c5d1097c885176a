WITH RECURSIVE windows AS (
    SELECT row_no, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM (SELECT row_no, unnest(lowered) AS word, unnest(range(len(lowered))) AS place FROM {document_words})
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place = 0 OR lead(word, 3) OVER text IS NOT NULL
),
sets AS (
    SELECT row_no, doc_id, list_distinct(list(shingle)) AS shingles
    FROM (SELECT row_no, doc_id FROM {document_words}) LEFT JOIN windows USING (row_no)
    GROUP BY row_no, doc_id
),
members AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.row_no AS row_no, other.row_no AS linked
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION
    SELECT linked, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
