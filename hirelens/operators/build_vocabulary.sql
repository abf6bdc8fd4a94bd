-- Sorted vocabularies numbered from 1 (0 is unknown).
WITH t AS (
  SELECT 'user' AS vocab, user_id AS token FROM interactions
  UNION SELECT 'job', CAST(job_id AS VARCHAR) FROM job_catalog
  UNION SELECT 'location', location FROM job_catalog
  UNION SELECT 'level', level FROM job_catalog
  UNION SELECT 'category', category FROM job_catalog
  UNION SELECT 'skill', unnest(skills) FROM job_catalog
)
SELECT vocab, token, CAST(row_number() OVER (PARTITION BY vocab ORDER BY token) AS INTEGER) AS idx
FROM t WHERE token IS NOT NULL
