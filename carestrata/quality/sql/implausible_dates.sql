SELECT visit_id, patient_id, visit_date, created_at, birth_date,
       coalesce(visit_date > created_at::DATE, false) AS after_load,
       coalesce(visit_date < birth_date, false) AS before_birth
FROM visits
LEFT JOIN (SELECT patient_id, min(birth_date) AS birth_date FROM patients GROUP BY patient_id) USING (patient_id)
WHERE after_load OR before_birth
