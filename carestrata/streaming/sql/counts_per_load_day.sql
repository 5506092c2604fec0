SELECT created_at::DATE AS load_date, count(*) AS row_count, count(*) - count(visit_id) AS null_visit_ids,
       count(*) - count(patient_id) AS null_patient_ids, count(*) - count(total_amount) AS null_amounts,
       count(*) - count(visit_date) AS bad_dates, coalesce(sum(total_amount), 0) AS amount_total
FROM visits
GROUP BY load_date
