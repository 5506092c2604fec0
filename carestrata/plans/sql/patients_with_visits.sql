SELECT patient_id, upper_first AS first_name, upper_last AS last_name, gender, birth_date,
       visit_id, visit_date, diagnosis_code, total_amount
FROM patients LEFT JOIN visits USING (patient_id)
