-- Per (user, job, behaviour): event count and the facets of the earliest such event.
SELECT user_id, job_id, behavior, n, f.job, f.location, f.level, f.category
FROM (
  SELECT user_id, job_id, behavior, count(DISTINCT seq) AS n,
    arg_min(struct_pack(job, location, level, category), seq) AS f
  FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL
  GROUP BY user_id, job_id, behavior)
