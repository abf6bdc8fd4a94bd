-- Each user's job ids in seq order, repeats kept.
SELECT user_id, list(job_id ORDER BY seq) AS jobs, CAST(count(*) AS INTEGER) AS n
FROM (SELECT DISTINCT user_id, seq, job_id FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL)
GROUP BY user_id
