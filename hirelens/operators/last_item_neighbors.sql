-- Neighbours of the job in each user's newest event.
WITH uj AS (SELECT DISTINCT user_id, job_id FROM interactions WHERE user_id IS NOT NULL AND job_id IS NOT NULL),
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
)
SELECT user_id, anchor_job_id, rank, similar_job_id, score FROM lin
