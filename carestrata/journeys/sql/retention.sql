WITH members AS (SELECT patient_id, min(visit_month) AS cohort_month FROM dated_visits GROUP BY patient_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, visit_month)::INT AS months_since,
       count(DISTINCT patient_id) AS active_patients, cohort_size, active_patients / cohort_size AS retention
FROM dated_visits JOIN members USING (patient_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
