-- Space-joined strong (>= 2.5) title, location and level values per user.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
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
  SELECT user_id, facet, value, sum(r * pow(2, -(n - greatest(k, 2) + 1))) AS score, CAST(n AS INTEGER) AS n
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, facet, value ORDER BY pos) AS k,
              count(*) OVER (PARTITION BY user_id, facet, value) AS n
    FROM fv WHERE value IS NOT NULL)
  GROUP BY user_id, facet, value, n
)
SELECT user_id,
  array_to_string(list(value ORDER BY CASE facet WHEN 'title' THEN 1 WHEN 'location' THEN 2 ELSE 3 END, value), ' ') AS query,
  CAST(count(*) AS INTEGER) AS n_phrases
FROM prof WHERE facet IN ('title', 'location', 'level') AND score >= 2.5
GROUP BY user_id
