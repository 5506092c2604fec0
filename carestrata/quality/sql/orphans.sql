SELECT v.*,
       CASE WHEN patient_id IS NULL THEN 'null_id'
            WHEN suggested_patient_id IS NULL THEN 'unknown_id'
            ELSE 'near_match' END AS reason,
       suggested_patient_id
FROM raw_visits v
ANTI JOIN registered USING (patient_id)
LEFT JOIN (
    SELECT upper(trim(patient_id, ' ')) AS folded_id, min(patient_id) AS suggested_patient_id FROM registered GROUP BY ALL
) ON folded_id = upper(trim(patient_id, ' '))
