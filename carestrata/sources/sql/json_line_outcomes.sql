-- DuckDB's JSON reader forgives trailing commas and NaN and takes a repeated key's first value,
-- so this statement holds only for files without these.
WITH objects AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS record
    FROM (SELECT DISTINCT * FROM patient_lines)
), judged AS (
    SELECT *, record ->> 'created_at' AS given_text,
           CASE WHEN regexp_full_match(given_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(given_text AS TIMESTAMP) END AS given_created_at,
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN given_text IS NOT NULL AND given_created_at IS NULL THEN 'bad_timestamp'
                ELSE 'loaded' END AS status
    FROM objects
)
SELECT file_name, line_no, status, record ->> 'patient_id' AS patient_id, record ->> 'first_name' AS first_name,
       record ->> 'last_name' AS last_name, record ->> 'gender' AS gender, record ->> 'dob' AS dob,
       given_created_at, NOT json_exists(record, '$.created_at') AS stamped
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM judged WHERE status <> 'loaded'
