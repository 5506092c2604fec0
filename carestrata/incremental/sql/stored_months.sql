SELECT visit_month, count(*) AS row_count, count(arrival_id) AS batch_rows, batch_rows > 0 AS refreshed,
       count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent
FROM all_visits
GROUP BY visit_month
