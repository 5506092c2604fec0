WITH monthly AS (
    SELECT visit_month, count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent,
           count(DISTINCT patient_id) AS patients,
           count(DISTINCT patient_id) FILTER (visit_month = first_month) AS first_time_patients
    FROM (SELECT *, min(visit_month) OVER (PARTITION BY patient_id) AS first_month FROM visits)
    WHERE visit_month IS NOT NULL
    GROUP BY visit_month
)
SELECT m.*, sum(m.total_spent) OVER (PARTITION BY year(m.visit_month) ORDER BY m.visit_month) AS spent_year_to_date,
       earlier.total_spent AS spent_prior_year
FROM monthly m LEFT JOIN monthly earlier ON earlier.visit_month = m.visit_month - INTERVAL 1 YEAR
