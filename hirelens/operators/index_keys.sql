-- user_id values numbered from 0 by falling distinct-event count, ties by value.
SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS INTEGER) AS idx, n
FROM (SELECT user_id AS value, count(DISTINCT seq) AS n FROM interactions WHERE user_id IS NOT NULL GROUP BY 1)
