-- Ten postings per search request: multi-field text score plus the user's
-- most-touched-jobs score and short-term taste (brute force, for checking).
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
idx AS (
  SELECT DISTINCT field, term, job_id FROM (
    SELECT job_id, 'title' AS field, unnest(regexp_extract_all(title, '[\p{L}\p{N}_]+')) AS term FROM cat
    UNION ALL SELECT job_id, 'category', unnest(regexp_extract_all(category, '[\p{L}\p{N}_]+')) FROM cat
    UNION ALL SELECT job_id, 'skill', unnest(regexp_extract_all(s, '[\p{L}\p{N}_]+'))
      FROM (SELECT job_id, unnest(skills) AS s FROM cat)
  )
),
req AS (
  SELECT request_id, username,
    username IS NULL OR username IN ('', 'String') AS anon,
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
  SELECT qw.request_id, i.job_id,
    sum(CASE i.field WHEN 'title' THEN 5 WHEN 'category' THEN 2 ELSE 1 END)::DOUBLE AS text
  FROM qw JOIN idx i ON i.term = qw.term
  GROUP BY 1, 2
),
cand AS (
  SELECT r.request_id, c.job_id, coalesce(t.text, 0.0) AS text
  FROM req r
  JOIN cat c ON (r.wloc IS NULL OR c.location = r.wloc) AND (r.wlvl IS NULL OR c.level = r.wlvl)
  LEFT JOIN txt t ON t.request_id = r.request_id AND t.job_id = c.job_id
  WHERE r.wloc IS NOT NULL OR r.wlvl IS NOT NULL OR t.text > 0
),
top40 AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY text DESC, job_id) AS trk
  FROM cand QUALIFY trk <= 40
),
recs AS (
  SELECT user_id, job_id,
    5.0 * (n - min(n) OVER (PARTITION BY user_id) + 1) / (max(n) OVER (PARTITION BY user_id) - min(n) OVER (PARTITION BY user_id) + 1) AS score
  FROM (
    SELECT user_id, job_id, n FROM (
      SELECT user_id, job_id, count(DISTINCT seq) AS n FROM interactions
      WHERE user_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, job_id) <= 20
  )
),
rated AS (
  SELECT DISTINCT seq, user_id, job_id,
    CASE behavior WHEN 'apply' THEN 5 WHEN 'search' THEN 4 WHEN 'like' THEN 4 WHEN 'view' THEN 3
                  WHEN 'ignore' THEN 1 WHEN 'dislike' THEN 0 WHEN 'hated' THEN 0 END::DOUBLE AS r
  FROM interactions
  WHERE user_id IS NOT NULL AND job_id IS NOT NULL
    AND behavior IN ('apply', 'search', 'like', 'view', 'ignore', 'dislike', 'hated')
),
last10 AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS pos FROM rated QUALIFY pos <= 10
),
fv AS (
  SELECT l.user_id, l.pos, l.r, 'title' AS facet, c.title AS value FROM last10 l JOIN cat c USING (job_id)
  UNION ALL SELECT l.user_id, l.pos, l.r, 'category', c.category FROM last10 l JOIN cat c USING (job_id)
  UNION ALL SELECT l.user_id, l.pos, l.r, 'location', c.location FROM last10 l JOIN cat c USING (job_id)
  UNION ALL SELECT l.user_id, l.pos, l.r, 'level', c.level FROM last10 l JOIN cat c USING (job_id)
),
prof AS (
  SELECT user_id, facet, value, sum(r * pow(2, -(n - greatest(k, 2) + 1))) AS score
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, facet, value ORDER BY pos) AS k,
              count(*) OVER (PARTITION BY user_id, facet, value) AS n
    FROM fv WHERE value IS NOT NULL)
  GROUP BY user_id, facet, value
),
scored AS (
  SELECT t.request_id, t.job_id, t.text, t.trk,
    (t.text + (coalesce(st.score, 0) + coalesce(sc.score, 0) + coalesce(sl.score, 0) + coalesce(sv.score, 0)))
      + coalesce(u.score, 0) AS score
  FROM top40 t
  JOIN req r USING (request_id)
  JOIN cat c USING (job_id)
  LEFT JOIN recs u ON NOT r.anon AND u.user_id = r.username AND u.job_id = t.job_id
  LEFT JOIN prof st ON NOT r.anon AND st.user_id = r.username AND st.facet = 'title' AND st.value = c.title
  LEFT JOIN prof sc ON NOT r.anon AND sc.user_id = r.username AND sc.facet = 'category' AND sc.value = c.category
  LEFT JOIN prof sl ON NOT r.anon AND sl.user_id = r.username AND sl.facet = 'location' AND sl.value = c.location
  LEFT JOIN prof sv ON NOT r.anon AND sv.user_id = r.username AND sv.facet = 'level' AND sv.value = c.level
)
SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, trk) AS INTEGER) AS rank,
  job_id, text AS text_score, score
FROM scored
QUALIFY rank <= 10
