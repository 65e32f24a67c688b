-- Distinct jobs per category and skill.
SELECT j.job_category, s.skill_name, count(DISTINCT j.job_id) AS job_count
FROM jobs j JOIN job_skills js ON j.job_id = js.job_id JOIN skills s ON js.skill_id = s.skill_id
GROUP BY j.job_category, s.skill_name
