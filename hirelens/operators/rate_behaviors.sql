-- Serving-scheme rating per distinct event; unrated behaviours dropped.
SELECT DISTINCT seq, user_id, job_id, behavior,
  CASE behavior WHEN 'apply' THEN 5 WHEN 'search' THEN 4 WHEN 'like' THEN 4 WHEN 'view' THEN 3
                WHEN 'ignore' THEN 1 WHEN 'dislike' THEN 0 WHEN 'hated' THEN 0 END::DOUBLE AS rating
FROM interactions
WHERE behavior IN ('apply', 'search', 'like', 'view', 'ignore', 'dislike', 'hated')
