-- Three postings whose title matches (or, after ignore or hated, does not match) the last job's title group.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
lastjob AS (
  SELECT user_id, job_id AS anchor_job_id, job, behavior FROM interactions
  WHERE user_id IS NOT NULL AND job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
),
u AS (
  SELECT user_id, string_split(job, '_')[2] AS grp, coalesce(behavior IN ('ignore', 'hated'), false) AS negative
  FROM lastjob WHERE len(string_split(job, '_')) >= 2
)
SELECT u.user_id, u.grp, u.negative,
  CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY c.job_id) AS INTEGER) AS rank, c.job_id
FROM u JOIN cat c ON CASE WHEN u.negative THEN NOT regexp_matches(c.title, u.grp) ELSE regexp_matches(c.title, u.grp) END
QUALIFY rank <= 3
