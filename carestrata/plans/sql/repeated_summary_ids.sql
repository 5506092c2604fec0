SELECT patient_id, count(*) AS n_records
FROM summary
GROUP BY patient_id
HAVING count(patient_id) > 1
