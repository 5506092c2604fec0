SELECT as_of, p.patient_id, full_name, gender, birth_date, count(visit_id) AS total_visits,
       coalesce(sum(total_amount), 0) AS total_spent, max(visit_date) AS latest_visit_date
FROM (VALUES (DATE '2024-01-01'), (DATE '2025-01-01'), (DATE '2026-01-01')) moments(as_of)
JOIN patients p ON p.created_at < as_of
LEFT JOIN visits v ON v.patient_id = p.patient_id AND v.created_at < as_of
GROUP BY ALL
