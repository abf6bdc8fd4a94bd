-- Each user's ten newest distinct events by seq.
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS INTEGER) AS pos,
  seq, ts, job_id, behavior, job, location, level, category
FROM (SELECT DISTINCT seq, ts, user_id, job_id, behavior, job, location, level, category
      FROM interactions WHERE user_id IS NOT NULL)
QUALIFY pos <= 10
