SELECT ['code', 'total'][grouping(code) + 1] AS breakdown, code,
       coalesce(list(total_amount ORDER BY total_amount), []) AS amounts
FROM visits WHERE total_amount IS NOT NULL
GROUP BY ROLLUP (code)
