-- Level code of every catalog row.
SELECT job_id, level,
  CAST(CASE level WHEN 'Fresher' THEN 1 WHEN 'Junior' THEN 2 WHEN 'Middle' THEN 3
                  WHEN 'Senior' THEN 4 WHEN 'Leader' THEN 5 END AS INTEGER) AS level_code
FROM job_catalog
