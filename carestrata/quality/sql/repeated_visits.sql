SELECT visit_id, count(*) AS n_rows,
       count(DISTINCT row(patient_id, visit_date, diagnosis_code, total_amount)) AS n_versions,
       count(DISTINCT patient_id) AS n_patients, CASE WHEN n_versions = 1 THEN 'copy' ELSE 'conflict' END AS kind,
       coalesce(sum(total_amount), 0) AS amount_total,
       min(created_at) AS first_loaded_at, max(created_at) AS last_loaded_at
FROM raw_visits
GROUP BY visit_id
HAVING count(visit_id) > 1
