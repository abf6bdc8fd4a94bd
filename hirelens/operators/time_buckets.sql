-- Rating times in 1000 even buckets from the earliest to the latest.
WITH s AS (SELECT min(epoch_s) AS lo, max(epoch_s) AS hi FROM ratings)
SELECT user_id, item_id, epoch_s,
  CAST(CASE WHEN hi = lo THEN 1 ELSE 1 + ((epoch_s - lo) * 999) // (hi - lo) END AS INTEGER) AS bucket
FROM ratings, s
