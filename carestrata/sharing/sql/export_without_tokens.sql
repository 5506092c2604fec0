SELECT gender, year(birth_date)::INT AS birth_year, total_visits, total_spent,
       year(latest_visit_date)::INT AS latest_visit_year
FROM summary
