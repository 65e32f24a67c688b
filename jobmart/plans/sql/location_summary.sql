-- Jobs, distinct companies and mean salary midpoint per location.
SELECT location, count(*) AS job_count, count(DISTINCT company_name) AS company_count,
       avg(CAST(salary_avg AS DOUBLE)) AS average_salary_usd
FROM jobs GROUP BY location
ORDER BY job_count DESC, location ASC NULLS LAST
