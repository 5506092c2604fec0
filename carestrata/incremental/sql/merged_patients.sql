WITH versions AS (FROM current_patients UNION ALL FROM all_patients WHERE arrival_id IS NOT NULL),
winners AS (
    FROM versions WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY arrival_id DESC) = 1
)
SELECT patient_id, w.first_name, w.last_name, w.gender, w.dob,
       CASE WHEN s.patient_id IS NULL THEN 'inserted'
            WHEN row(w.first_name, w.last_name, w.gender, w.dob)
                 IS DISTINCT FROM row(s.first_name, s.last_name, s.gender, s.dob) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN current_patients s USING (patient_id)
