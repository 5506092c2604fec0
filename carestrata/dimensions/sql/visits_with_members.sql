WITH versions AS (FROM current_patients UNION ALL FROM all_patients WHERE arrival_id IS NOT NULL),
winners AS (
    FROM versions WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY arrival_id DESC) = 1
)
SELECT visit_id, v.patient_id, w.patient_id IS NOT NULL AS registered, full_name, gender, birth_date,
       listed.diagnosis_code, chapter, visit_date, total_amount
FROM all_visits v
LEFT JOIN winners w ON w.patient_id = v.patient_id
LEFT JOIN diagnosis_codes listed ON listed.diagnosis_code = v.code
