SELECT patient_id, first_name, last_name, gender, dob, created_at AS given_created_at, arrival_id IS NOT NULL AS stamped
FROM all_patients
