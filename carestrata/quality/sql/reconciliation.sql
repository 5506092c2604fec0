WITH taken AS (
    SELECT *, (SELECT count(*) FROM raw_patients p WHERE p.patient_id = v.patient_id) AS times FROM raw_visits v
)
SELECT 'raw' AS line_item, count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent FROM taken
UNION ALL
SELECT 'null_patient', count(visit_id), coalesce(sum(total_amount), 0) FROM taken WHERE patient_id IS NULL
UNION ALL
SELECT 'unknown_patient', count(visit_id), coalesce(sum(total_amount), 0)
FROM taken WHERE patient_id IS NOT NULL AND times = 0
UNION ALL
SELECT 'repeated_patient', count(visit_id), coalesce(sum(total_amount), 0)
FROM (SELECT *, unnest(range(1, times)) FROM taken)
UNION ALL
SELECT 'summary', coalesce(sum(total_visits), 0)::BIGINT, coalesce(sum(total_spent), 0) FROM summary
