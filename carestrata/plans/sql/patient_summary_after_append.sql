SELECT * FROM next_summary
