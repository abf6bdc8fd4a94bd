-- Multi-field hits per request before the cut to 40.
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
req AS (
  SELECT request_id, username, location AS req_location, level AS req_level,
    CASE WHEN keyword IS NULL OR keyword = '' THEN 'Data' ELSE keyword END AS kw,
    CASE WHEN location IS NULL OR location IN ('', 'all') THEN NULL
         WHEN location = 'Ha Noi' THEN 'HN' WHEN location = 'Ho Chi Minh' THEN 'HCM'
         WHEN location = 'Da Nang' THEN 'DN' ELSE location END AS wloc,
    CASE WHEN level IS NULL OR level IN ('', 'all') THEN NULL ELSE level END AS wlvl
  FROM search_requests
),
qw AS (
  SELECT request_id, unnest(w) AS term, unnest(range(len(w))) AS qpos
  FROM (SELECT request_id, regexp_extract_all(kw, '[\p{L}\p{N}_]+') AS w FROM req)
),
txt AS (
  SELECT qw.request_id, i.job_id FROM qw JOIN idx i ON i.term = qw.term AND i.field IN ('title', 'category', 'skill')
  GROUP BY 1, 2
),
cand AS (
  SELECT r.request_id, c.job_id
  FROM req r
  JOIN cat c ON (r.wloc IS NULL OR c.location = r.wloc) AND (r.wlvl IS NULL OR c.level = r.wlvl)
  LEFT JOIN txt t ON t.request_id = r.request_id AND t.job_id = c.job_id
  WHERE r.wloc IS NOT NULL OR r.wlvl IS NOT NULL OR t.job_id IS NOT NULL
)
SELECT r.request_id, count(c.job_id)::BIGINT AS hits
FROM search_requests r LEFT JOIN cand c USING (request_id)
GROUP BY r.request_id
