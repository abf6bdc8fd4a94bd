-- (value, rating) per facet of each user's ten newest events; others and null rate 3.
WITH last10 AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS INTEGER) AS pos,
    CASE behavior WHEN 'apply' THEN 5 WHEN 'search' THEN 4 WHEN 'like' THEN 4 WHEN 'view' THEN 3
                  WHEN 'ignore' THEN 1 WHEN 'dislike' THEN 0 WHEN 'hated' THEN 0 ELSE 3 END::DOUBLE AS rating
  FROM (SELECT DISTINCT seq, user_id, job_id, behavior, job, level, location FROM interactions WHERE user_id IS NOT NULL)
  QUALIFY pos <= 10
)
SELECT user_id, 'job' AS facet, pos, job AS value, rating FROM last10
UNION ALL SELECT user_id, 'job_id', pos, CAST(job_id AS VARCHAR), rating FROM last10
UNION ALL SELECT user_id, 'level', pos, level, rating FROM last10
UNION ALL SELECT user_id, 'location', pos, location, rating FROM last10
