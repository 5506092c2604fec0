SELECT source_column,
       regexp_replace(regexp_replace(trim(date_text, ' '), '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS n_rows, count(DISTINCT date_text) AS n_values, min(date_text) AS example
FROM (
    SELECT 'dob' AS source_column, dob AS date_text FROM patients WHERE birth_date IS NULL
    UNION ALL
    SELECT 'visit_date', date_text FROM visits WHERE visit_date IS NULL
)
WHERE date_text IS NOT NULL
GROUP BY ALL
