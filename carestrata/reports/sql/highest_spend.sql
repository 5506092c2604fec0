SELECT (rank() OVER (ORDER BY total_spent DESC))::INT AS spend_rank, *
FROM summary
QUALIFY spend_rank <= 100
