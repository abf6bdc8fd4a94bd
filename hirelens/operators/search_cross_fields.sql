-- Cross-field search: each keyword position scores its best of title 5, location 1, level 1.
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
),
req AS (SELECT request_id, keyword AS kw FROM search_requests WHERE keyword IS NOT NULL AND keyword <> ''),
qw AS (
  SELECT request_id, unnest(w) AS term, unnest(range(len(w))) AS qpos
  FROM (SELECT request_id, regexp_extract_all(kw, '[\p{L}\p{N}_]+') AS w FROM req)
),
best AS (
  SELECT qw.request_id, qw.qpos, i.job_id,
    max(CASE i.field WHEN 'title' THEN 5 ELSE 1 END) AS b
  FROM qw JOIN idx i ON i.term = qw.term AND i.field IN ('title', 'location', 'level')
  GROUP BY 1, 2, 3
),
scores AS (SELECT request_id, job_id, sum(b)::DOUBLE AS score FROM best GROUP BY 1, 2)
SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, job_id) AS INTEGER) AS rank,
  job_id, score
FROM scores QUALIFY rank <= 100
