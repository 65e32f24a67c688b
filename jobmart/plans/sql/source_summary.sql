-- Jobs, distinct companies and categories, and mean salary midpoint per board.
SELECT source_name, count(*) AS job_count, count(DISTINCT company_name) AS company_count,
       count(DISTINCT job_category) AS category_count, avg(CAST(salary_avg AS DOUBLE)) AS average_salary_usd
FROM jobs GROUP BY source_name
ORDER BY job_count DESC, source_name ASC NULLS LAST
