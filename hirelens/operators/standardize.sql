-- Rating times as z-scores with the population standard deviation.
WITH s AS (SELECT avg(epoch_s) AS m, stddev_pop(epoch_s) AS sd FROM ratings)
SELECT user_id, item_id, epoch_s, CASE WHEN sd = 0 THEN 0.0 ELSE (epoch_s - m) / sd END AS z
FROM ratings, s
