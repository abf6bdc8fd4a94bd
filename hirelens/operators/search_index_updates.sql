-- Terms that each version of a posting adds or removes, by comparing whole term sets.
WITH kept AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id, posted_at ORDER BY title NULLS FIRST, category NULLS FIRST,
                             location NULLS FIRST, level NULLS FIRST, skills NULLS FIRST) = 1
),
v AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_id ORDER BY posted_at) AS INT) AS version FROM kept),
cells AS (
  SELECT job_id, version, 'title' AS field, title AS text FROM v
  UNION ALL SELECT job_id, version, 'category', category FROM v
  UNION ALL SELECT job_id, version, 'location', location FROM v
  UNION ALL SELECT job_id, version, 'level', level FROM v
  UNION ALL SELECT job_id, version, 'skill', unnest(skills) FROM v
),
terms AS (
  SELECT DISTINCT job_id, version, field, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS term FROM cells
),
changed AS (
  SELECT job_id, version, field, term, 'add' AS change FROM terms n
  WHERE NOT EXISTS (SELECT 1 FROM terms o WHERE o.job_id = n.job_id AND o.version = n.version - 1
                    AND o.field = n.field AND o.term = n.term)
  UNION ALL
  SELECT job_id, version + 1, field, term, 'remove' FROM terms o
  WHERE NOT EXISTS (SELECT 1 FROM terms n WHERE n.job_id = o.job_id AND n.version = o.version + 1
                    AND n.field = o.field AND n.term = o.term)
)
SELECT job_id, version, posted_at, field, term, change FROM changed JOIN v USING (job_id, version)
