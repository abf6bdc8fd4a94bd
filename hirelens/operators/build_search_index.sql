-- Case-sensitive word postings per field of the current catalog rows.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
idx AS (
  SELECT DISTINCT field, term, job_id FROM (
    SELECT job_id, 'title' AS field, unnest(regexp_extract_all(title, '[\p{L}\p{N}_]+')) AS term FROM cat
    UNION ALL SELECT job_id, 'category', unnest(regexp_extract_all(category, '[\p{L}\p{N}_]+')) FROM cat
    UNION ALL SELECT job_id, 'location', unnest(regexp_extract_all(location, '[\p{L}\p{N}_]+')) FROM cat
    UNION ALL SELECT job_id, 'level', unnest(regexp_extract_all(level, '[\p{L}\p{N}_]+')) FROM cat
    UNION ALL SELECT job_id, 'skill', unnest(regexp_extract_all(s, '[\p{L}\p{N}_]+'))
      FROM (SELECT job_id, unnest(skills) AS s FROM cat)
  )
)
SELECT field, term, job_id FROM idx
