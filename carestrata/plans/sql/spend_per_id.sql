SELECT patient_id, sum(total_amount) AS total_spent FROM visits WHERE patient_id IS NOT NULL GROUP BY ALL
