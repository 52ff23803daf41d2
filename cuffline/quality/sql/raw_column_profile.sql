WITH counts AS (SELECT table_name, column_name, value, count(*) AS n FROM raw_cells GROUP BY ALL)
SELECT table_name, column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value <> trim(value, ' ')), 0)::BIGINT AS padded,
       count(value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
