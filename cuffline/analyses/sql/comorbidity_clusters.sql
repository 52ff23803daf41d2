WITH RECURSIVE edges AS (
    SELECT unnest([code_a, code_b]) AS coddia, unnest([code_b, code_a]) AS other
    FROM comorbidity_pairs
    WHERE 20 * patients >= patients_a + patients_b - patients
), reachable AS (
    SELECT * FROM edges
    UNION
    SELECT reachable.coddia, edges.other FROM reachable JOIN edges ON reachable.other = edges.coddia
)
SELECT coddia, min(other) AS cluster_code, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.coddia = reachable.coddia) AS links
FROM reachable
GROUP BY coddia
