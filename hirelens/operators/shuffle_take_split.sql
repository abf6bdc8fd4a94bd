-- Sizes of the 80% train block and the next 20% test block.
WITH n AS (SELECT count(*) AS total FROM ratings)
SELECT 'train' AS part, CAST(floor(total * 0.8) AS BIGINT) AS n FROM n
UNION ALL SELECT 'test', CAST(least(floor(total * 0.2), total - floor(total * 0.8)) AS BIGINT) FROM n
