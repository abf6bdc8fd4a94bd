-- One row per distinct event and element of its skills list.
SELECT seq, CAST(pos AS INTEGER) AS pos, user_id, job_id, behavior, skills[pos] AS skill
FROM (SELECT seq, user_id, job_id, behavior, skills, unnest(range(1, len(skills) + 1)) AS pos
      FROM (SELECT DISTINCT seq, user_id, job_id, behavior, skills FROM interactions))
