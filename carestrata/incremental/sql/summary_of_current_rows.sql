SELECT patient_id, full_name, gender, birth_date, count(visit_id) AS total_visits,
       coalesce(sum(total_amount), 0) AS total_spent, max(visit_date) AS latest_visit_date
FROM current_patients LEFT JOIN current_visits USING (patient_id)
GROUP BY ALL
