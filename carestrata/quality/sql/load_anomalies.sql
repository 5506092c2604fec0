WITH loads AS (
    SELECT 'raw_patients' AS table_name, created_at::DATE AS load_date, created_at FROM raw_patients
    UNION ALL
    SELECT 'raw_visits', created_at::DATE, created_at FROM raw_visits
), calendar AS (
    SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
), counts AS (
    SELECT table_name, load_date, count(created_at) AS row_count
    FROM calendar LEFT JOIN loads USING (table_name, load_date)
    GROUP BY ALL
)
SELECT *,
       (lag(row_count, 7) OVER earlier + lag(row_count, 14) OVER earlier
        + lag(row_count, 21) OVER earlier + lag(row_count, 28) OVER earlier) / 4 AS baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline'
            WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM counts
WINDOW earlier AS (PARTITION BY table_name ORDER BY load_date)
