SELECT patient_id, CASE WHEN patient_id IS NULL THEN 'not_null' ELSE 'unique' END AS check_name, count(*) AS n_records,
       list(first_load ORDER BY first_load NULLS LAST)[CASE WHEN patient_id IS NULL THEN 1 ELSE 2 END] AS failing_since
FROM (SELECT patient_id, min(created_at) AS first_load FROM patients GROUP BY patient_id, full_name, gender, birth_date)
GROUP BY patient_id
HAVING patient_id IS NULL OR n_records > 1
