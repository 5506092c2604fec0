SELECT visit_id, patient_id, total_amount, created_at, patient_loaded_at,
       CASE WHEN patient_loaded_at IS NULL THEN 'waiting' ELSE 'resolved' END AS status
FROM raw_visits
LEFT JOIN (SELECT patient_id, min(created_at) AS patient_loaded_at FROM raw_patients GROUP BY patient_id) USING (patient_id)
WHERE patient_id IS NOT NULL AND created_at IS NOT NULL AND coalesce(patient_loaded_at > created_at, true)
