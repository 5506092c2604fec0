SELECT patient_id, latest_visit_date FROM visit_totals
