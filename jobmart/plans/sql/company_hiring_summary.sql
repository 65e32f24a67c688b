-- Jobs, distinct locations and categories, and mean salary midpoint per company.
SELECT company_name, count(*) AS job_count, count(DISTINCT location) AS unique_locations,
       count(DISTINCT job_category) AS unique_categories, avg(CAST(salary_avg AS DOUBLE)) AS average_salary_usd
FROM jobs GROUP BY company_name
ORDER BY job_count DESC, company_name ASC NULLS LAST
