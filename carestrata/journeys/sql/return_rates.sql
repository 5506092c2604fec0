WITH seen AS (SELECT DISTINCT patient_id, visit_date, code FROM dated_visits),
followed AS (
    SELECT c.code, count(later.visit_date) > 0 AS came_back, bool_or(later.code = c.code) AS same_code
    FROM seen c
    LEFT JOIN seen later
        ON later.patient_id = c.patient_id AND later.visit_date BETWEEN c.visit_date + 1 AND c.visit_date + 30
    WHERE c.code IS NOT NULL
    GROUP BY c.patient_id, c.visit_date, c.code
)
SELECT code, count(*) AS cases, count(*) FILTER (came_back) AS returned,
       count(*) FILTER (same_code) AS returned_same_code, returned / cases AS return_rate
FROM followed
GROUP BY code
