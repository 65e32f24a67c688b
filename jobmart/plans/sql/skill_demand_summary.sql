-- Distinct tagged jobs per skill of the bridge.
SELECT s.skill_id, s.skill_name, count(DISTINCT js.job_id) AS job_count
FROM job_skills js JOIN skills s ON js.skill_id = s.skill_id
GROUP BY s.skill_id, s.skill_name
ORDER BY job_count DESC, skill_name
