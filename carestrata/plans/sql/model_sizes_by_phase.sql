SELECT unnest(phases) AS phase, model, materialized, row_count, amount_total
FROM (
    SELECT ['built'] AS phases, 'stg_patients' AS model, 'view' AS materialized, count(*) AS row_count,
           NULL::DECIMAL(38, 2) AS amount_total
    FROM patients
    UNION ALL
    SELECT ['appended', 'rebuilt'], 'stg_patients', 'view', count(*), NULL FROM all_patients
    UNION ALL
    SELECT ['built'], 'stg_visits', 'view', count(*), coalesce(sum(total_amount), 0) FROM visits
    UNION ALL
    SELECT ['appended', 'rebuilt'], 'stg_visits', 'view', count(*), coalesce(sum(total_amount), 0) FROM all_visits
    UNION ALL
    SELECT ['built', 'appended'], 'fct_patient_summary', 'table', count(*), coalesce(sum(total_spent), 0) FROM summary
    UNION ALL
    SELECT ['rebuilt'], 'fct_patient_summary', 'table', count(*), coalesce(sum(total_spent), 0) FROM next_summary
)
