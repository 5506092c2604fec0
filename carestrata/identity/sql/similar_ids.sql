-- DuckDB counts edits in bytes, so each pair is first respelt in single-byte characters.
WITH named AS (SELECT patient_id, birth_date, string_split(given || ' ' || family, '') AS letters FROM identities),
pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.letters AS one, b.letters AS other,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM named a JOIN named b ON a.birth_date = b.birth_date AND a.patient_id < b.patient_id
)
SELECT patient_id_a, patient_id_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
       ))::INT AS edits
FROM pairs
GROUP BY patient_id_a, patient_id_b
HAVING edits <= 2
