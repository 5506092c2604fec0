SELECT r.visit_id, r.patient_id, r.visit_date, r.total_amount, c.visit_date IS NOT NULL AS matched,
       c.visit_id AS charge_visit_id, c.visit_date AS charge_date
FROM (SELECT *, row_number() OVER () AS row_no FROM visits WHERE total_amount < 0) r
LEFT JOIN visits c ON c.patient_id = r.patient_id AND c.total_amount = -r.total_amount AND c.visit_date <= r.visit_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY c.visit_date DESC, c.visit_id DESC) = 1
