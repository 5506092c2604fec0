SELECT ['both', 'month', 'code', 'total'][grouping(visit_month, code) + 1] AS breakdown, visit_month, code,
       count(*) AS n_rows, count(DISTINCT patient_id) AS patients
FROM dated_visits
GROUP BY CUBE (visit_month, code)
