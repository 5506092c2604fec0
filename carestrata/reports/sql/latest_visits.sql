SELECT patient_id, visit_date AS latest_visit_date, visit_id, diagnosis_code, total_amount
FROM registered LEFT JOIN dated_visits USING (patient_id)
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY visit_date DESC, created_at DESC, visit_id DESC, total_amount DESC, diagnosis_code DESC
) = 1
