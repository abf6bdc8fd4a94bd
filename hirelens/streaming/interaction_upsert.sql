WITH ev AS (
  SELECT DISTINCT ON (seq) * FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL ORDER BY seq
)
SELECT user_id, job_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_events,
  arg_max_null(ts, seq) AS ts, arg_max_null(behavior, seq) AS behavior, arg_max_null(job, seq) AS job,
  arg_max_null(category, seq) AS category, arg_max_null(location, seq) AS location, arg_max_null(level, seq) AS level,
  arg_max_null(skills, seq) AS skills, arg_max_null(salary, seq) AS salary
FROM ev GROUP BY user_id, job_id
