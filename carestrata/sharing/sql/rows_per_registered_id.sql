SELECT patient_id, patient_rows, coalesce(visit_rows, 0) AS visit_rows, coalesce(amounts, 0) AS amount_total
FROM (SELECT patient_id, count(*) AS patient_rows FROM raw_patients WHERE patient_id IS NOT NULL GROUP BY patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS visit_rows, sum(total_amount) AS amounts FROM raw_visits GROUP BY patient_id)
    USING (patient_id)
