SELECT patient_id, first_name AS raw_first_name, last_name AS raw_last_name,
       upper_first AS first_name, upper_last AS last_name
FROM patients
