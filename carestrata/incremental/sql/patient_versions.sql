WITH loads AS (
    SELECT *, row(upper_first, upper_last, gender, birth_date) AS details
    FROM patients WHERE patient_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, created_at ORDER BY first_name DESC, last_name DESC, gender DESC, dob DESC
    ) = 1
), changes AS (
    FROM loads QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY patient_id ORDER BY created_at)
)
SELECT patient_id, (row_number() OVER history)::INT AS version_no, upper_first AS first_name, upper_last AS last_name,
       gender, birth_date, created_at AS valid_from, lead(created_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY patient_id ORDER BY created_at)
