SELECT patient_id, full_name, gender, birth_date, count(*) AS patient_rows
FROM patients
GROUP BY ALL
