SELECT DISTINCT visit_id, patient_id, visit_date, diagnosis_code, total_amount
FROM raw_visits
