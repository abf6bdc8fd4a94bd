WITH ev AS (SELECT DISTINCT ON (seq) * FROM interactions WHERE user_id IS NOT NULL ORDER BY seq)
SELECT user_id, max(seq) AS seq,
  arg_max_null(ts, seq) AS ts, arg_max_null(job_id, seq) AS job_id, arg_max_null(behavior, seq) AS behavior,
  arg_max_null(job, seq) AS job, arg_max_null(location, seq) AS location, arg_max_null(level, seq) AS level,
  arg_max_null(category, seq) AS category, count(*) AS n_events
FROM ev GROUP BY user_id
