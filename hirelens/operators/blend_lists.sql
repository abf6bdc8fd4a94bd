-- Top 10 of the user's list, then top 10 of the last job's neighbours; first place wins.
WITH tjr AS (
  SELECT user_id, rank, job_id, n,
    5.0::DOUBLE * (n - min(n) OVER (PARTITION BY user_id) + 1)
      / (max(n) OVER (PARTITION BY user_id) - min(n) OVER (PARTITION BY user_id) + 1) AS score
  FROM (
    SELECT user_id, job_id, n, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, job_id) AS INTEGER) AS rank
    FROM (SELECT user_id, job_id, count(DISTINCT seq) AS n FROM interactions
          WHERE user_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2)
    QUALIFY rank <= 20)
),
uj AS (SELECT DISTINCT user_id, job_id FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
ctr AS (
  SELECT job_a AS job_id, rank, job_b AS similar_job_id, shared,
    5.0::DOUBLE * (shared - min(shared) OVER (PARTITION BY job_a) + 1)
      / (max(shared) OVER (PARTITION BY job_a) - min(shared) OVER (PARTITION BY job_a) + 1) AS score
  FROM (
    SELECT job_a, job_b, shared, CAST(row_number() OVER (PARTITION BY job_a ORDER BY shared DESC, job_b) AS INTEGER) AS rank
    FROM (SELECT a.job_id AS job_a, b.job_id AS job_b, count(*) AS shared FROM uj a JOIN uj b USING (user_id) GROUP BY 1, 2)
    QUALIFY rank <= 20)
),
lastjob AS (
  SELECT user_id, job_id AS anchor_job_id, job, behavior FROM interactions
  WHERE user_id IS NOT NULL AND job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
),
lin AS (
  SELECT l.user_id, l.anchor_job_id, c.rank, c.similar_job_id, c.score
  FROM lastjob l JOIN ctr c ON c.job_id = l.anchor_job_id
),
ab AS (
  SELECT user_id, job_id, 0 AS src, rank FROM tjr WHERE rank <= 10
  UNION ALL SELECT user_id, similar_job_id, 1, rank FROM lin
  WHERE rank <= 10 AND user_id IN (SELECT user_id FROM tjr)
),
first AS (SELECT user_id, job_id, arg_min(src, src * 1000 + rank) AS src, min(src * 1000 + rank) AS o FROM ab GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY o) AS INTEGER) AS rank, job_id, src = 0 AS from_a
FROM first
