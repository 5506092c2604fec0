SELECT CASE grouping(chapter, category, c.diagnosis_code)
           WHEN 0 THEN 'code' WHEN 1 THEN 'category' WHEN 3 THEN 'chapter' ELSE 'total' END AS rollup_level,
       chapter, category, c.diagnosis_code, count(visit_id) AS total_visits,
       coalesce(sum(total_amount), 0) AS total_spent, count(DISTINCT patient_id) AS patients
FROM visits LEFT JOIN diagnosis_codes c ON c.diagnosis_code = code
GROUP BY ROLLUP (chapter, category, c.diagnosis_code)
