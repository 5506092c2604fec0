SELECT * FROM summary WHERE patient_id IS NULL
