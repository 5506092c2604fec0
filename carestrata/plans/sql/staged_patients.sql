SELECT patient_id, upper_first AS first_name, upper_last AS last_name, gender, birth_date, created_at
FROM patients
