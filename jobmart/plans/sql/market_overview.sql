-- One-row market overview: distinct non-NULL jobs, boards, companies, locations, categories; mean midpoint.
SELECT count(DISTINCT job_id) AS total_jobs, count(DISTINCT source_name) AS total_sources,
       count(DISTINCT company_name) AS total_companies, count(DISTINCT location) AS total_locations,
       count(DISTINCT job_category) AS total_categories, avg(CAST(salary_avg AS DOUBLE)) AS average_salary_usd
FROM jobs
