SELECT column_name, heavy_value, count(*) AS exact_rows, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_rows
FROM (SELECT patient_id, diagnosis_code FROM raw_visits) UNPIVOT (heavy_value FOR column_name IN (patient_id, diagnosis_code))
GROUP BY column_name, heavy_value
