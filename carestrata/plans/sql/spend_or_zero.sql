SELECT patient_id, sum(total_amount) AS amount_sum, coalesce(amount_sum, 0) AS total_spent
FROM registered LEFT JOIN visits USING (patient_id)
GROUP BY patient_id
