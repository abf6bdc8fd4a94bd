-- Title words plus every phrase of a synonym rule matched at a position.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
tw AS (SELECT job_id, regexp_extract_all(title, '[\p{L}\p{N}_]+') AS w FROM cat),
tword AS (SELECT job_id, unnest(w) AS term, unnest(range(1, len(w) + 1)) AS pos FROM tw),
ph AS (
  SELECT rule_id, regexp_extract_all(trim(p), '[\p{L}\p{N}_]+') AS pw
  FROM (SELECT rule_id, unnest(string_split(rule, ',')) AS p FROM synonym_rules)
),
ph2 AS (SELECT rule_id, pw, array_to_string(pw, ' ') AS k, len(pw) AS n FROM ph WHERE len(pw) > 0),
grams AS (
  SELECT t.job_id, p0.pos, array_to_string(t.w[p0.pos:p0.pos + l.n - 1], ' ') AS k
  FROM tw t, (SELECT DISTINCT n FROM ph2) l, (SELECT job_id, unnest(range(1, len(w) + 1)) AS pos FROM tw) p0
  WHERE p0.job_id = t.job_id AND p0.pos + l.n - 1 <= len(t.w)
),
matched AS (SELECT DISTINCT g.job_id, g.pos, p.rule_id FROM grams g JOIN ph2 p ON p.k = g.k),
expanded AS (
  SELECT m.job_id, CAST(m.pos + i - 1 AS INTEGER) AS pos, p.pw[i] AS term
  FROM matched m JOIN ph2 p ON p.rule_id = m.rule_id, range(1, len(p.pw) + 1) r(i)
)
SELECT DISTINCT job_id, CAST(pos AS INTEGER) AS pos, term FROM (
  SELECT job_id, pos, term FROM tword UNION ALL SELECT job_id, pos, term FROM expanded)
