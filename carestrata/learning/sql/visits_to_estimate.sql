SELECT visit_id, patient_id, visit_date, diagnosis_code, total_amount,
       CASE WHEN total_amount IS NULL THEN 'missing' ELSE 'test' END AS kind
FROM raw_visits
WHERE total_amount IS NULL OR (total_amount > 0 AND (created_at IS NULL OR created_at >= DATE '2025-07-01'))
