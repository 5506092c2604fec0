SELECT 'fct_patient_summary' AS model, 'patient_id' AS column_name, check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'unique' AS check_name, count(*) AS failures
    FROM (SELECT patient_id FROM summary GROUP BY patient_id HAVING count(patient_id) > 1)
    UNION ALL
    SELECT 'not_null', count(*) FROM summary WHERE patient_id IS NULL
)
