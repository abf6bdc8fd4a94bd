-- Apply, search and view arrays of the older catalog, one row per element.
WITH e AS (
  SELECT job_id AS owner_job_id, 'apply' AS source, tag.apply AS arr FROM seeded_jobs
  UNION ALL SELECT job_id, 'search', tag.search FROM seeded_jobs
  UNION ALL SELECT job_id, 'view', tag.view FROM seeded_jobs
),
x AS (SELECT owner_job_id, source, unnest(arr) AS el, unnest(range(1, len(arr) + 1)) AS pos FROM e)
SELECT owner_job_id, source, CAST(pos AS INTEGER) AS pos, el.userid AS user_id, el.job_id, el.job, el.skill AS skills,
  el.level, el.location, el.salary, el.behavior, el.time
FROM x
