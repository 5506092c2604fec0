WITH date_texts AS (SELECT date_text FROM parsed_dates WHERE parsed IS NOT NULL)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'raw_patients' AS model, 'patient_id' AS column_name, 'unique' AS check_name, count(*) AS failures
    FROM (SELECT patient_id FROM raw_patients GROUP BY patient_id HAVING count(patient_id) > 1)
    UNION ALL SELECT 'raw_patients', 'patient_id', 'not_null', count(*) FROM raw_patients WHERE patient_id IS NULL
    UNION ALL SELECT 'raw_patients', 'gender', 'accepted_values', count(*) FROM raw_patients WHERE gender NOT IN ('M', 'F')
    UNION ALL SELECT 'raw_patients', 'dob', 'parses', count(dob) FROM raw_patients WHERE dob NOT IN (FROM date_texts)
    UNION ALL SELECT 'raw_visits', 'visit_id', 'unique', count(*)
    FROM (SELECT visit_id FROM raw_visits GROUP BY visit_id HAVING count(visit_id) > 1)
    UNION ALL SELECT 'raw_visits', 'visit_id', 'not_null', count(*) FROM raw_visits WHERE visit_id IS NULL
    UNION ALL SELECT 'raw_visits', 'patient_id', 'not_null', count(*) FROM raw_visits WHERE patient_id IS NULL
    UNION ALL SELECT 'raw_visits', 'patient_id', 'relationships', count(patient_id)
    FROM raw_visits ANTI JOIN raw_patients USING (patient_id)
    UNION ALL SELECT 'raw_visits', 'visit_date', 'parses', count(visit_date)
    FROM raw_visits WHERE visit_date NOT IN (FROM date_texts)
    UNION ALL SELECT 'raw_visits', 'diagnosis_code', 'relationships', count(diagnosis_code)
    FROM raw_visits ANTI JOIN diagnosis_codes USING (diagnosis_code)
    UNION ALL SELECT 'raw_visits', 'total_amount', 'not_null', count(*) FROM raw_visits WHERE total_amount IS NULL
)
