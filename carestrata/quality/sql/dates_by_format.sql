SELECT source_column, date_text, n_rows, parsed AS default_date,
       coalesce(parsed, CASE
           WHEN regexp_full_match(date_text, ' *(\d\d?/\d\d?/|\d\d?-[A-Za-z]{3}-)\d{4} *') AND date_text NOT LIKE '%0000%'
           THEN try_strptime(trim(date_text, ' '), ['%m/%d/%Y', '%d-%b-%Y'])::DATE
       END) AS extended_date
FROM (
    SELECT 'dob' AS source_column, dob AS date_text, count(*) AS n_rows FROM raw_patients GROUP BY dob
    UNION ALL
    SELECT 'visit_date', visit_date, count(*) FROM raw_visits GROUP BY visit_date
) LEFT JOIN parsed_dates USING (date_text)
WHERE date_text IS NOT NULL
