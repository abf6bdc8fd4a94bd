-- The last applied catalog row of each job_id, in posted_at then title order.
SELECT job_id, title, category, location, level, skills, salary, image, posted_at FROM job_catalog
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title DESC) = 1
