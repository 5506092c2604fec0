SELECT visit_id, v.patient_id, total_amount, v.created_at, p.created_at AS patient_loaded_at,
       full_name, gender, birth_date
FROM (SELECT *, row_number() OVER () AS row_no FROM raw_visits) v
LEFT JOIN patients p ON p.patient_id = v.patient_id AND p.created_at <= v.created_at
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY p.created_at DESC, first_name DESC, last_name DESC, gender DESC, dob DESC
) = 1
