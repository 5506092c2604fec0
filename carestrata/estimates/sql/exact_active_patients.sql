SELECT d.visit_date, n_rows, count(DISTINCT patient_id) FILTER (p.visit_date > d.visit_date - 30) AS patients_30d,
       count(DISTINCT patient_id) AS patients_365d
FROM (SELECT visit_date, count(*) AS n_rows FROM dated_visits GROUP BY visit_date) d
JOIN patient_days p ON p.visit_date BETWEEN d.visit_date - 364 AND d.visit_date
GROUP BY d.visit_date, n_rows
