-- Every distinct event with the current catalog facets and comma-joined skills.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
)
SELECT e.seq, e.user_id, e.job_id, e.behavior, c.title, c.category, c.location, c.level, c.salary,
  array_to_string(c.skills, ',') AS skills_text
FROM (SELECT DISTINCT seq, user_id, job_id, behavior FROM interactions) e
LEFT JOIN cat c USING (job_id)
