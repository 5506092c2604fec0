SELECT visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at
FROM visits
