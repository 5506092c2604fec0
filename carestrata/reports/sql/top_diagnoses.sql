SELECT visit_month, (row_number() OVER (PARTITION BY visit_month ORDER BY total_visits DESC, code))::INT AS place,
       code, total_visits, total_spent,
       total_visits / nullif(sum(total_visits) OVER (PARTITION BY visit_month), 0) AS visit_share
FROM (
    SELECT visit_month, code, count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent
    FROM visits WHERE visit_month IS NOT NULL AND code IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
