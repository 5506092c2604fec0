WITH placed AS (
    SELECT coalesce(total_spent, 0) AS spent, row_number() OVER (ORDER BY spent DESC) AS place, count(*) OVER () AS n
    FROM registered LEFT JOIN visit_totals USING (patient_id)
), percents AS (
    SELECT ((100 * place + n - 1) // n)::INT AS top_percent, count(*) AS patients, sum(spent) AS total_spent,
           min(spent) AS min_spent
    FROM placed GROUP BY top_percent
)
SELECT *, sum(total_spent) OVER (ORDER BY top_percent) / nullif(sum(total_spent) OVER (), 0) AS cumulative_share
FROM percents
