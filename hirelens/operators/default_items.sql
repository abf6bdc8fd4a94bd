-- The ten smallest job ids with the title of their latest row.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY job_id) AS INTEGER) AS rank, job_id, title
FROM cat QUALIFY rank <= 10
