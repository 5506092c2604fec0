SELECT *, (visit_date - lag(visit_date) OVER history)::INT AS days_since_previous,
       sum(total_spent) OVER history AS spent_to_date,
       (sum(total_visits) OVER (history RANGE INTERVAL 364 DAYS PRECEDING))::BIGINT AS visits_365d
FROM patient_days
WINDOW history AS (PARTITION BY patient_id ORDER BY visit_date)
