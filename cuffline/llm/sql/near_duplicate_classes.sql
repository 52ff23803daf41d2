WITH RECURSIVE lowered AS (
    SELECT doc_id,
           [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR word IN words] AS words
    FROM document_words
), shingled AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN generate_series(1, least(len(words), greatest(len(words) - 4, 1)))])
               AS shingles
    FROM lowered
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), linked AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, linked.other FROM reached JOIN linked ON reached.other = linked.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
