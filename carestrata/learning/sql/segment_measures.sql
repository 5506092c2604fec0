SELECT patient_id, count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent,
       (DATE '2026-01-01' - max(visit_date))::INT AS days_since
FROM dated_visits WHERE visit_date < DATE '2026-01-01'
GROUP BY patient_id
