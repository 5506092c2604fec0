SELECT visit_month, n_rows, lags[(n_rows + 1) // 2] AS median_lag, lags[(95 * n_rows + 99) // 100] AS p95_lag,
       lags[-1] AS max_lag, late_rows, late_amount
FROM (
    SELECT visit_month, count(*) AS n_rows, list(days ORDER BY days) AS lags, count(*) FILTER (days > 30) AS late_rows,
           coalesce(sum(total_amount) FILTER (days > 30), 0) AS late_amount
    FROM (SELECT *, (created_at::DATE - visit_date)::INT AS days FROM visits)
    WHERE days IS NOT NULL
    GROUP BY visit_month
)
