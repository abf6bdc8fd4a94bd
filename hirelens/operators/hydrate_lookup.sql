-- User lists with the earliest catalog row of each id; unknown ids kept with nulls.
WITH first AS (
  SELECT * FROM job_catalog
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at ASC, title ASC) = 1
),
tjr AS (
  SELECT user_id, rank, job_id, n,
    5.0::DOUBLE * (n - min(n) OVER (PARTITION BY user_id) + 1)
      / (max(n) OVER (PARTITION BY user_id) - min(n) OVER (PARTITION BY user_id) + 1) AS score
  FROM (
    SELECT user_id, job_id, n, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, job_id) AS INTEGER) AS rank
    FROM (SELECT user_id, job_id, count(DISTINCT seq) AS n FROM interactions
          WHERE user_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2)
    QUALIFY rank <= 20)
)
SELECT t.user_id, t.rank, t.job_id, t.score, f.title, f.location, f.level, f.salary
FROM tjr t LEFT JOIN first f USING (job_id)
