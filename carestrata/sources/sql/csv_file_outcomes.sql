SELECT file_name, records, bad_records, first_bad_line,
       CASE WHEN bad_records = 0 THEN 'loaded' ELSE 'rejected' END AS status,
       CASE WHEN bad_records = 0 THEN records ELSE 0 END AS loaded_rows,
       CASE WHEN bad_records = 0 THEN amounts ELSE 0 END AS loaded_amount
FROM (
    SELECT file_name, count(line_no) AS records, count(*) FILTER (status <> 'loaded') AS bad_records,
           min(line_no) FILTER (status <> 'loaded') AS first_bad_line, coalesce(sum(amount), 0) AS amounts
    FROM (SELECT DISTINCT file_name FROM visit_lines) LEFT JOIN csv_records USING (file_name)
    GROUP BY file_name
)
