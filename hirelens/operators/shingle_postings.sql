-- Lower-cased 1- to 3-word shingles of each title.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
tw AS (SELECT job_id, list_transform(regexp_extract_all(title, '[\p{L}\p{N}_]+'), lambda x: lower(x)) AS w FROM cat)
SELECT DISTINCT job_id, array_to_string(w[i:i + n - 1], ' ') AS shingle
FROM tw, range(1, 4) r(n), range(1, 400) s(i)
WHERE i + n - 1 <= len(w)
