-- Jobs per board and category.
SELECT source_name, job_category, count(*) AS job_count FROM jobs GROUP BY source_name, job_category
