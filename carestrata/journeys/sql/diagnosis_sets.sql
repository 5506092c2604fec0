WITH RECURSIVE diagnosed AS (
    SELECT DISTINCT patient_id, code FROM visits
    WHERE patient_id IS NOT NULL AND code IN (SELECT diagnosis_code FROM diagnosis_codes)
), everyone AS (
    SELECT count(DISTINCT patient_id) AS n FROM diagnosed
), held AS (
    SELECT DISTINCT patient_id, []::VARCHAR[] AS members FROM diagnosed
    UNION ALL
    SELECT patient_id, list_append(members, code)
    FROM held JOIN diagnosed USING (patient_id)
    WHERE len(members) = 0 OR code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, code) >= (SELECT greatest(10, n / 200) FROM everyone)
)
SELECT array_to_string(members, '|') AS codes, len(members)::INT AS set_size, count(*) AS patients,
       count(*) / (SELECT n FROM everyone) AS support
FROM held WHERE len(members) > 0
GROUP BY members
