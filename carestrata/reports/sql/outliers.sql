WITH charges AS (FROM visits WHERE total_amount > 0),
quartiles AS (
    SELECT code, count(*) AS code_rows, list(total_amount ORDER BY total_amount) AS amounts,
           amounts[(code_rows + 3) // 4] AS lower_quartile, amounts[(3 * code_rows + 3) // 4] AS upper_quartile
    FROM charges GROUP BY code
)
SELECT visit_id, patient_id, code, total_amount, code_rows, lower_quartile, upper_quartile
FROM charges JOIN quartiles USING (code)
WHERE total_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
