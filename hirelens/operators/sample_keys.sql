-- The three smallest rated user ids.
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS rank, user_id
FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL) QUALIFY rank <= 3
