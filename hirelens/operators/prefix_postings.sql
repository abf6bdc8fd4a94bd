-- Prefixes of 2 to 7 characters of each title word.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
tw AS (SELECT job_id, regexp_extract_all(title, '[\p{L}\p{N}_]+') AS w FROM cat),
tword AS (SELECT job_id, unnest(w) AS term, unnest(range(1, len(w) + 1)) AS pos FROM tw)
SELECT DISTINCT job_id, substring(term, 1, k) AS prefix
FROM tword, range(2, 8) r(k)
WHERE k <= length(term)
