-- Rows in each warehouse table.
SELECT 'jobs' AS table_name, count(*) AS row_count FROM jobs
UNION ALL SELECT 'skills', count(*) FROM skills
UNION ALL SELECT 'job_skills', count(*) FROM job_skills
