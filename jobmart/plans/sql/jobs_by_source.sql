-- Jobs per board, largest first.
SELECT source_name, count(*) AS job_count FROM jobs GROUP BY source_name
ORDER BY job_count DESC, source_name ASC NULLS LAST
