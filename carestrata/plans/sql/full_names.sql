SELECT patient_id, upper_first AS first_name, upper_last AS last_name, full_name
FROM patients
