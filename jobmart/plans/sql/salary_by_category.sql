-- Jobs and mean salary minimum, maximum and midpoint per job_category.
SELECT job_category, count(*) AS job_count,
       avg(CAST(salary_min AS DOUBLE)) AS salary_min_avg,
       avg(CAST(salary_max AS DOUBLE)) AS salary_max_avg,
       avg(CAST(salary_avg AS DOUBLE)) AS salary_avg
FROM jobs GROUP BY job_category
