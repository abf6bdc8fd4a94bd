-- Each user's twenty most-touched jobs of their newest month, with the number of their months.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, user_id, job_id, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL
),
n AS (SELECT user_id, month, job_id, count(*) AS n FROM ev GROUP BY ALL),
top AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, month ORDER BY n DESC, job_id) AS rank FROM n QUALIFY rank <= 20
),
lists AS (
  SELECT user_id, month, list(job_id ORDER BY rank) AS recs,
         list(5.0 * (n - lo + 1) / (hi - lo + 1) ORDER BY rank) AS scores
  FROM (SELECT *, min(n) OVER (PARTITION BY user_id, month) AS lo, max(n) OVER (PARTITION BY user_id, month) AS hi FROM top)
  GROUP BY ALL
)
SELECT user_id, min(month) OVER (PARTITION BY user_id) AS first_month, month AS last_month,
       CAST(count(*) OVER (PARTITION BY user_id) AS INT) AS runs, recs, scores
FROM lists QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY month DESC) = 1
