-- Per user the 20 jobs with the largest summed serving rating, scaled into (0, 5].
WITH raw AS (
  SELECT user_id, job_id, sum(r) AS raw FROM (
    SELECT DISTINCT seq, user_id, job_id,
      CASE behavior WHEN 'apply' THEN 5 WHEN 'search' THEN 4 WHEN 'like' THEN 4 WHEN 'view' THEN 3
                    WHEN 'ignore' THEN 1 WHEN 'dislike' THEN 0 WHEN 'hated' THEN 0 END::DOUBLE AS r
    FROM interactions
    WHERE user_id IS NOT NULL AND job_id IS NOT NULL
      AND behavior IN ('apply', 'search', 'like', 'view', 'ignore', 'dislike', 'hated'))
  GROUP BY 1, 2
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY raw DESC, job_id) AS INTEGER) AS rank
  FROM raw QUALIFY rank <= 20
)
SELECT user_id, rank, job_id, raw,
  5.0::DOUBLE * (raw - min(raw) OVER (PARTITION BY user_id) + 1)
    / (max(raw) OVER (PARTITION BY user_id) - min(raw) OVER (PARTITION BY user_id) + 1) AS score
FROM top
