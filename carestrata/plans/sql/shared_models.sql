-- Every date text with the date that staging reads from it.
parsed_dates AS (
    SELECT date_text, try_strptime(regexp_extract(date_text, '[0-9]+-[0-9]+-[0-9]+'), '%Y-%m-%d')::DATE AS parsed
    FROM (
        SELECT dob AS date_text FROM raw_patients UNION SELECT dob FROM new_patients
        UNION SELECT visit_date FROM raw_visits UNION SELECT visit_date FROM new_visits
    )
    WHERE regexp_full_match(date_text, ' *\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)? *')
      AND NOT regexp_matches(date_text, '^ *0000')
),
-- The raw tables together with the next batches. DuckDB's upper() does not expand the sharp s.
all_patients AS (
    SELECT loaded.*, parsed AS birth_date,
           upper(replace(first_name, 'ß', 'SS')) AS upper_first,
           upper(replace(last_name, 'ß', 'SS')) AS upper_last,
           upper_first || ' ' || upper_last AS full_name
    FROM (FROM raw_patients UNION ALL BY NAME FROM new_patients) loaded
    LEFT JOIN parsed_dates ON date_text = dob
),
all_visits AS (
    SELECT loaded.* EXCLUDE (visit_date), loaded.visit_date AS date_text, parsed AS visit_date,
           nullif(upper(trim(diagnosis_code, ' ')), '') AS code,
           date_trunc('month', parsed)::DATE AS visit_month
    FROM (FROM raw_visits UNION ALL BY NAME FROM new_visits) loaded
    LEFT JOIN parsed_dates ON parsed_dates.date_text = loaded.visit_date
),
patients AS (FROM all_patients WHERE arrival_id IS NULL),
visits AS (FROM all_visits WHERE arrival_id IS NULL),
registered AS (SELECT DISTINCT patient_id FROM raw_patients WHERE patient_id IS NOT NULL),
-- The summary before and after the next batches.
summary AS (
    SELECT patient_id, full_name, gender, birth_date, count(visit_id) AS total_visits,
           coalesce(sum(total_amount), 0) AS total_spent, max(visit_date) AS latest_visit_date
    FROM patients LEFT JOIN visits USING (patient_id)
    GROUP BY ALL
),
next_summary AS (
    SELECT patient_id, full_name, gender, birth_date, count(visit_id) AS total_visits,
           coalesce(sum(total_amount), 0) AS total_spent, max(visit_date) AS latest_visit_date
    FROM all_patients LEFT JOIN all_visits USING (patient_id)
    GROUP BY ALL
),
visit_totals AS (
    SELECT patient_id, count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent,
           max(visit_date) AS latest_visit_date
    FROM visits WHERE patient_id IS NOT NULL
    GROUP BY ALL
),
current_patients AS (
    FROM patients WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY created_at DESC, first_name DESC, last_name DESC, gender DESC, dob DESC
    ) = 1
),
current_visits AS (
    FROM visits
    QUALIFY coalesce(visit_id, '') = '' OR row_number() OVER (
        PARTITION BY visit_id
        ORDER BY created_at DESC, total_amount DESC, patient_id DESC, date_text DESC, diagnosis_code DESC
    ) = 1
),
dated_visits AS (FROM visits WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL),
patient_days AS (
    SELECT patient_id, visit_date, count(visit_id) AS total_visits, coalesce(sum(total_amount), 0) AS total_spent
    FROM dated_visits
    GROUP BY ALL
),
identities AS (
    SELECT DISTINCT patient_id, trim(upper_first, ' ') AS given, trim(upper_last, ' ') AS family, birth_date
    FROM patients
    WHERE patient_id IS NOT NULL AND given <> '' AND family <> '' AND birth_date <> DATE '1900-01-01'
),
-- Each CSV record with its five fields and what becomes of it.
csv_records AS (
    SELECT file_name, line_no, fields,
           CASE WHEN regexp_full_match(fields[5], ' *[+-]?\d+(\.\d+)? *')
                THEN try_cast(round(try_cast(fields[5] AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END AS amount,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN fields[5] IS NOT NULL AND amount IS NULL THEN 'bad_amount'
                ELSE 'loaded' END AS status
    FROM (
        SELECT file_name, line_no,
               CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') THEN [
                   nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                   FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
               ] END AS fields
        FROM (SELECT DISTINCT * FROM visit_lines WHERE line_no > 1)
    )
)
