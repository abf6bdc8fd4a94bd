-- Distinct (user, job) pairs with their number of distinct events.
SELECT user_id, job_id, count(DISTINCT seq) AS n_events
FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL
GROUP BY 1, 2
