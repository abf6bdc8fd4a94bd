-- Lower-cased title tokens with ids from a frequency vocabulary (2 upwards, 1 unknown).
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
toks AS (
  SELECT job_id, unnest(w) AS token, CAST(unnest(range(1, len(w) + 1)) AS INTEGER) AS pos
  FROM (SELECT job_id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS w FROM cat)
),
vocab AS (
  SELECT token, row_number() OVER (ORDER BY n DESC, token) + 1 AS token_id
  FROM (SELECT token, count(*) AS n FROM toks GROUP BY 1)
  QUALIFY token_id < 10002
)
SELECT t.job_id, t.pos, t.token, CAST(coalesce(v.token_id, 1) AS INTEGER) AS token_id
FROM toks t LEFT JOIN vocab v USING (token)
