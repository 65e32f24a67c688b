-- Distinct jobs and their mean salary minimum, maximum and midpoint per skill.
WITH pairs AS (
  SELECT DISTINCT j.job_id, s.skill_name, j.salary_min, j.salary_max, j.salary_avg
  FROM jobs j JOIN job_skills js ON j.job_id = js.job_id JOIN skills s ON js.skill_id = s.skill_id
)
SELECT skill_name, count(DISTINCT job_id) AS job_count,
       avg(CAST(salary_min AS DOUBLE)) AS salary_min_avg,
       avg(CAST(salary_max AS DOUBLE)) AS salary_max_avg,
       avg(CAST(salary_avg AS DOUBLE)) AS salary_avg
FROM pairs GROUP BY skill_name
