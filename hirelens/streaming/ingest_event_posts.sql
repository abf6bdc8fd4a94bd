WITH p AS (SELECT DISTINCT ON (post_id) * FROM event_posts ORDER BY post_id),
j AS (
  SELECT post_id, received_at, body,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM p
),
t AS (
  SELECT *,
    json_type(b, '$.userid') AS ut, json_extract_string(b, '$.userid') AS uid,
    json_type(b, '$.jobId') AS jt, json_extract_string(b, '$.jobId') AS jtext,
    json_type(b, '$.behavior') AS bt
  FROM j
),
v AS (
  SELECT *,
    CASE WHEN jt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(jtext AS BIGINT)
         WHEN jt = 'VARCHAR' AND regexp_full_match(jtext, '[0-9]+') THEN TRY_CAST(jtext AS BIGINT) END AS jid
  FROM t
)
SELECT post_id, received_at, uid AS user_id, jid AS job_id,
  lower(json_extract_string(b, '$.behavior')) AS behavior,
  CASE lower(json_extract_string(b, '$.behavior')) WHEN 'apply' THEN 'Applied' WHEN 'view' THEN 'Viewed'
       WHEN 'ignore' THEN 'Ignored' ELSE 'Disliked' END AS status,
  json_extract_string(b, '$.job') AS title,
  list_filter(list_transform(string_split(json_extract_string(b, '$.skill'), ','), lambda s: trim(s)),
              lambda s: length(s) > 0) AS skills,
  json_extract_string(b, '$.level') AS level, json_extract_string(b, '$.location') AS location,
  json_extract_string(b, '$.category') AS category,
  TRY_CAST(json_extract_string(b, '$.salary') AS INTEGER) AS salary,
  TRY_CAST(json_extract_string(b, '$.time') AS TIMESTAMP) AS event_time
FROM v
WHERE b IS NOT NULL AND ut = 'VARCHAR' AND length(uid) > 0 AND jid IS NOT NULL AND bt = 'VARCHAR'
