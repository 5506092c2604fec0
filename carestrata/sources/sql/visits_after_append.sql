SELECT visit_id, patient_id, date_text AS visit_date, diagnosis_code, total_amount,
       created_at AS given_created_at, arrival_id IS NOT NULL AS stamped
FROM all_visits
