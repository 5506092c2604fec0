WITH RECURSIVE index_visits AS (
    SELECT patient_id, min(visit_date) AS index_date FROM patient_days GROUP BY patient_id
    UNION ALL
    SELECT patient_id, min(visit_date)
    FROM index_visits JOIN patient_days USING (patient_id)
    WHERE visit_date > index_date + 30
    GROUP BY patient_id
)
SELECT patient_id, index_date, count(*) - 1 AS follow_up_days, sum(total_visits)::BIGINT AS total_visits,
       sum(total_spent) AS total_spent
FROM index_visits JOIN patient_days USING (patient_id)
WHERE visit_date BETWEEN index_date AND index_date + 30
GROUP BY patient_id, index_date
