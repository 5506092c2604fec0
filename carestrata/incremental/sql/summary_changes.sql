SELECT n.patient_id, n.full_name, n.gender, n.birth_date,
       CASE WHEN o.total_visits IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       o.total_visits AS old_total_visits, n.total_visits AS new_total_visits,
       o.total_spent AS old_total_spent, n.total_spent AS new_total_spent,
       o.latest_visit_date AS old_latest_visit_date, n.latest_visit_date AS new_latest_visit_date
FROM (FROM next_summary EXCEPT FROM summary) n
LEFT JOIN summary o
    ON o.patient_id IS NOT DISTINCT FROM n.patient_id AND o.full_name IS NOT DISTINCT FROM n.full_name
   AND o.gender IS NOT DISTINCT FROM n.gender AND o.birth_date IS NOT DISTINCT FROM n.birth_date
