SELECT 'stg_patients' AS model, 'view' AS materialized, count(*) AS row_count, NULL::DECIMAL(38, 2) AS amount_total
FROM patients
UNION ALL SELECT 'stg_visits', 'view', count(*), coalesce(sum(total_amount), 0) FROM visits
UNION ALL SELECT 'fct_patient_summary', 'table', count(*), coalesce(sum(total_spent), 0) FROM summary
