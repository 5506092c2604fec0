SELECT patient_id, coalesce(sum(total_amount) FILTER (year(visit_date) = 2025), 0) AS actual_spent
FROM dated_visits
GROUP BY patient_id
HAVING min(visit_date) < DATE '2025-01-01'
