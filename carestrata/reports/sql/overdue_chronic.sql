SELECT patient_id, max(visit_date) AS last_seen, (DATE '2026-01-01' - last_seen)::INT AS days_since,
       count(DISTINCT code) FILTER (is_chronic) AS chronic_codes,
       max(visit_date) FILTER (is_chronic) AS last_chronic_date
FROM visits JOIN registered USING (patient_id) LEFT JOIN diagnosis_codes c ON c.diagnosis_code = code
WHERE visit_date < DATE '2026-01-01'
GROUP BY patient_id
HAVING chronic_codes > 0 AND days_since > 365
