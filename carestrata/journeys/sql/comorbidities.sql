WITH diagnosed AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT DISTINCT patient_id, code FROM visits WHERE patient_id IS NOT NULL AND code IS NOT NULL)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, a.n AS patients_a, b.n AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM diagnosed) / (a.n * b.n) AS lift
FROM diagnosed a JOIN diagnosed b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
HAVING count(*) >= 5
