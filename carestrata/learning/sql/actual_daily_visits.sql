SELECT chapter, visit_date, count(visit_id) AS actual_visits
FROM (
    SELECT chapter, DATE '2025-10-01' + unnest(range(28))::INT AS visit_date
    FROM (SELECT DISTINCT chapter FROM diagnosis_codes)
)
LEFT JOIN (SELECT chapter, visit_date, visit_id FROM visits JOIN diagnosis_codes c ON c.diagnosis_code = code)
    USING (chapter, visit_date)
GROUP BY chapter, visit_date
