SELECT * FROM visit_totals
