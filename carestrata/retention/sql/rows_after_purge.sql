WITH last_days AS (
    SELECT patient_id, max(day) FILTER (patient_id IS NOT NULL) AS last_active
    FROM (
        SELECT patient_id, created_at::DATE AS day FROM patients
        UNION ALL SELECT patient_id, created_at::DATE FROM visits
        UNION ALL SELECT patient_id, visit_date FROM visits
    )
    GROUP BY ALL
)
SELECT patient_id,
       (SELECT count(*) FROM patients WHERE patient_id IS NOT DISTINCT FROM kept.patient_id) AS patient_rows,
       (SELECT count(*) FROM visits WHERE patient_id IS NOT DISTINCT FROM kept.patient_id) AS visit_rows,
       (SELECT count(*) FROM summary WHERE patient_id IS NOT DISTINCT FROM kept.patient_id) AS summary_rows,
       (SELECT coalesce(sum(total_spent), 0) FROM summary WHERE patient_id IS NOT DISTINCT FROM kept.patient_id)
           AS summary_spent,
       last_active
FROM last_days kept
WHERE last_active IS NULL OR last_active >= DATE '2024-01-01'
