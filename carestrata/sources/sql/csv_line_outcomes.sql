SELECT file_name, line_no, status, fields[1] AS visit_id, fields[2] AS patient_id, fields[3] AS visit_date,
       fields[4] AS diagnosis_code, amount AS total_amount
FROM csv_records WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM csv_records WHERE status <> 'loaded'
