-- Postings passing each distinct (location, level) request filter.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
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
f AS (SELECT DISTINCT req_location, req_level, wloc, wlvl FROM req)
SELECT f.req_location, f.req_level, c.job_id
FROM f JOIN cat c ON (f.wloc IS NULL OR c.location = f.wloc) AND (f.wlvl IS NULL OR c.level = f.wlvl)
