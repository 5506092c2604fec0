SELECT 'raw_patients' AS table_name, count(*) AS row_count,
       count(DISTINCT row(patient_id, first_name, last_name, gender, dob)) AS distinct_rows,
       5 * count(*) - count(patient_id) - count(first_name) - count(last_name) - count(gender) - count(dob) AS null_cells,
       NULL::DECIMAL(38, 2) AS amount_total, count(*) AS stamped_rows, least(count(*), 1) AS distinct_stamps
FROM raw_patients
UNION ALL
SELECT 'raw_visits', count(*),
       count(DISTINCT row(visit_id, patient_id, visit_date, diagnosis_code, total_amount)),
       5 * count(*) - count(visit_id) - count(patient_id) - count(visit_date) - count(diagnosis_code) - count(total_amount),
       sum(total_amount), count(*), least(count(*), 1)
FROM raw_visits
