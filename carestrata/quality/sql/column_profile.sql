WITH cells AS (
    SELECT 'raw_patients' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_patients) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_visits', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_visits) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, cell, trim(cell, ' ') AS trimmed, count(*) AS n FROM cells GROUP BY ALL
), declared AS (
    SELECT 'raw_patients' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE raw_patients)
    UNION ALL
    SELECT 'raw_visits', column_name, column_type = 'VARCHAR' FROM (DESCRIBE raw_visits)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (trimmed = ''), 0)::BIGINT END AS blank_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (trimmed NOT IN ('', cell)), 0)::BIGINT END AS padded_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length,
       CASE WHEN is_text THEN first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) END AS top_value
FROM declared LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
