WITH summarized AS (
    SELECT patient_id, count(*) AS summary_rows, count(DISTINCT [full_name]) > 1 AS name_differs,
           count(DISTINCT [gender]) > 1 AS gender_differs, count(DISTINCT [birth_date]) > 1 AS birth_date_differs,
           sum(total_visits) AS summary_visits, sum(total_spent) AS summary_spent
    FROM summary GROUP BY patient_id
)
SELECT patient_id, raw_rows, summary_rows, name_differs, gender_differs, birth_date_differs,
       summary_rows = 1 AS passes_unique, (summary_visits - coalesce(total_visits, 0))::BIGINT AS excess_visits,
       summary_spent - coalesce(total_spent, 0) AS excess_spent
FROM (SELECT patient_id, count(*) AS raw_rows FROM raw_patients GROUP BY patient_id HAVING raw_rows > 1)
JOIN summarized USING (patient_id)
LEFT JOIN visit_totals USING (patient_id)
