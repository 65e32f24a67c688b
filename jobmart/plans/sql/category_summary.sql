-- Jobs, distinct companies and locations, and mean salary midpoint per category.
SELECT job_category, count(*) AS job_count, count(DISTINCT company_name) AS company_count,
       count(DISTINCT location) AS location_count, avg(CAST(salary_avg AS DOUBLE)) AS average_salary_usd
FROM jobs GROUP BY job_category
ORDER BY job_count DESC, job_category ASC NULLS LAST
