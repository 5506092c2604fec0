SELECT patient_id, total_visits FROM visit_totals
