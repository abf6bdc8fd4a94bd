-- Skill lists as numbers over the catalog's sorted skills: 0 fills up, 1 is unknown.
WITH vocab AS (
  SELECT skill, row_number() OVER (ORDER BY skill) + 1 AS idx
  FROM (SELECT DISTINCT unnest(skills) AS skill FROM job_catalog) WHERE skill IS NOT NULL AND skill <> ''
),
tokens AS (
  SELECT job_id, unnest(t) AS token, unnest(range(len(t))) AS pos
  FROM (SELECT job_id, list_filter(string_split(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ','), ','), lambda x: x <> '') AS t FROM seeded_jobs)
),
lists AS (
  SELECT job_id, list(coalesce(idx, 1) ORDER BY pos) AS ids FROM tokens LEFT JOIN vocab ON skill = token GROUP BY job_id
),
most AS (SELECT coalesce(max(len(ids)), 0) AS n FROM lists)
SELECT job_id, CAST(coalesce(len(ids), 0) AS INT) AS n_tokens,
  CAST(coalesce(ids, []) || list_transform(range(n - coalesce(len(ids), 0)), lambda x: 0) AS INT[]) AS skill_ids
FROM seeded_jobs LEFT JOIN lists USING (job_id), most
