-- Frequency numbering of each facet column.
WITH cells AS (
  SELECT DISTINCT seq, 'user_id' AS facet, user_id AS value FROM interactions
  UNION ALL SELECT DISTINCT seq, 'job_id', CAST(job_id AS VARCHAR) FROM interactions
  UNION ALL SELECT DISTINCT seq, 'job', job FROM interactions
  UNION ALL SELECT DISTINCT seq, 'location', location FROM interactions
  UNION ALL SELECT DISTINCT seq, 'level', level FROM interactions
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
FROM (SELECT facet, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY 1, 2)
