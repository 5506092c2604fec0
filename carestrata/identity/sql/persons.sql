WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_id AS one, b.patient_id AS other
    FROM identities a JOIN identities b USING (given, family, birth_date)
), reached AS (
    SELECT patient_id, patient_id AS relative_id FROM registered
    UNION
    SELECT patient_id, other FROM reached JOIN links ON one = relative_id
)
SELECT patient_id, person_id, count(*) OVER person AS id_count,
       coalesce(sum(total_visits) OVER person, 0)::BIGINT AS person_visits,
       coalesce(sum(total_spent) OVER person, 0) AS person_spent
FROM (SELECT patient_id, min(relative_id) AS person_id FROM reached GROUP BY patient_id)
LEFT JOIN visit_totals USING (patient_id)
WINDOW person AS (PARTITION BY person_id)
