-- Character 2- to 5-grams of each title as stored.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
)
SELECT DISTINCT job_id, substring(title, i, n) AS gram
FROM cat, range(2, 6) r(n), range(1, length(title) + 1) s(i)
WHERE i + n - 1 <= length(title)
