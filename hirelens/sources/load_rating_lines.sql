-- Valid rating lines: four fields after trimming, typed.
WITH t AS (
  SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM rating_lines
),
p AS (
  SELECT line_no, len(f) AS n, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
    TRY_CAST(f[3] AS FLOAT) AS rating, TRY_CAST(f[4] AS BIGINT) AS epoch_s
  FROM t
)
SELECT line_no, user_id, item_id, rating, epoch_s FROM p
WHERE n = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
