SELECT gender, year(birth_date)::INT AS birth_year, year(latest_visit_date)::INT AS latest_visit_year,
       count(DISTINCT patient_id) + count(*) FILTER (patient_id IS NULL) AS patients
FROM summary
GROUP BY gender, birth_year, latest_visit_year
HAVING patients < 5
