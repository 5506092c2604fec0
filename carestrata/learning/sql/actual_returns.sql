SELECT patient_id, visit_date,
       EXISTS (
           FROM patient_days later
           WHERE later.patient_id = d.patient_id AND later.visit_date BETWEEN d.visit_date + 1 AND d.visit_date + 30
       ) AS returned
FROM patient_days d
WHERE visit_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'
