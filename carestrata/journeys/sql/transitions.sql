WITH neighbours AS (
    SELECT code AS from_code, lead(code) OVER history AS to_code, lead(visit_date) OVER history - visit_date AS gap
    FROM (SELECT DISTINCT patient_id, visit_date, visit_id, code FROM dated_visits WHERE code IS NOT NULL)
    WINDOW history AS (PARTITION BY patient_id ORDER BY visit_date, visit_id NULLS FIRST, code)
)
SELECT from_code, to_code, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS probability,
       avg(gap) AS mean_gap_days
FROM neighbours WHERE to_code IS NOT NULL
GROUP BY from_code, to_code
