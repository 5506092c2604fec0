WITH known AS (FROM visits WHERE created_at < DATE '2026-01-01'),
delays AS (
    SELECT visit_month, greatest(date_diff('month', visit_month, created_at), 0) AS delay,
           date_diff('month', visit_month, DATE '2025-12-01') AS age
    FROM known WHERE age >= 0
),
steps AS (
    SELECT step, avg((delay < step)::INT) AS there_before
    FROM (
        SELECT delay, unnest(generate_series(delay, age)) AS step
        FROM delays WHERE visit_month >= (SELECT date_trunc('month', min(created_at)) FROM known)
    )
    GROUP BY ALL
)
SELECT *, loaded_rows / nullif(loaded_share, 0) AS expected_rows
FROM (
    SELECT visit_month, loaded_rows,
           (SELECT coalesce(product(there_before), 1) FROM steps WHERE step > recent.age) AS loaded_share
    FROM (SELECT visit_month, age, count(*) AS loaded_rows FROM delays WHERE age < 12 GROUP BY ALL) recent
)
