WITH aged AS (
    SELECT patient_id, visit_id, total_amount, gender,
           year(visit_date) - year(birth_date) - (strftime(visit_date, '%m%d') < strftime(birth_date, '%m%d'))::INT AS years,
           CASE WHEN visit_date >= birth_date THEN (years // 10 * 10)::INT END AS age_band
    FROM visits JOIN current_patients USING (patient_id)
)
SELECT ['both', 'age', 'gender', 'total'][grouping(age_band, gender) + 1] AS breakdown, age_band, gender,
       count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent,
       count(DISTINCT patient_id) AS patients
FROM aged
GROUP BY CUBE (age_band, gender)
