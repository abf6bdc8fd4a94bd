-- Stored lists of users who made search requests.
WITH tjr AS (
  SELECT user_id, rank, job_id, n,
    5.0::DOUBLE * (n - min(n) OVER (PARTITION BY user_id) + 1)
      / (max(n) OVER (PARTITION BY user_id) - min(n) OVER (PARTITION BY user_id) + 1) AS score
  FROM (
    SELECT user_id, job_id, n, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, job_id) AS INTEGER) AS rank
    FROM (SELECT user_id, job_id, count(DISTINCT seq) AS n FROM interactions
          WHERE user_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2)
    QUALIFY rank <= 20)
)
SELECT user_id, rank, job_id, score FROM tjr
WHERE user_id IN (SELECT username FROM search_requests WHERE username IS NOT NULL)
