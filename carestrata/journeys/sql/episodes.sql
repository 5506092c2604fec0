WITH gaps AS (
    SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) AS gap FROM patient_days
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30) OVER (PARTITION BY patient_id ORDER BY visit_date) AS opened
    FROM gaps
)
SELECT patient_id, opened::INT AS episode_no, min(visit_date) AS start_date, max(visit_date) AS end_date,
       count(*) AS visit_days, sum(total_visits)::BIGINT AS total_visits, sum(total_spent) AS total_spent
FROM numbered
GROUP BY patient_id, opened
