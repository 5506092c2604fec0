WITH versions AS (FROM current_visits UNION ALL FROM all_visits WHERE arrival_id IS NOT NULL),
winners AS (
    FROM versions
    QUALIFY coalesce(visit_id, '') = '' OR row_number() OVER (PARTITION BY visit_id ORDER BY arrival_id DESC) = 1
)
SELECT w.visit_id, w.patient_id, w.date_text AS visit_date, w.diagnosis_code, w.total_amount,
       CASE WHEN w.arrival_id IS NULL THEN 'unchanged'
            WHEN s.visit_id IS NULL THEN 'inserted'
            WHEN row(w.patient_id, w.date_text, w.diagnosis_code, w.total_amount)
                 IS DISTINCT FROM row(s.patient_id, s.date_text, s.diagnosis_code, s.total_amount) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN current_visits s ON s.visit_id = nullif(w.visit_id, '')
