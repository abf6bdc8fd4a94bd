-- The ten commonest title phrases that begin with each typed keyword, comparing every pair.
WITH cat AS (
  SELECT * FROM job_catalog WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY posted_at DESC, title ASC) = 1
),
runs AS (
  SELECT job_id, string_split(trim(regexp_replace(unnest(regexp_extract_all(title, '[\p{L}\p{N}\s]+')), '\s+', ' ', 'g')), ' ') AS w FROM cat
),
phrases AS (
  SELECT phrase, count(*) AS postings FROM (
    SELECT DISTINCT job_id, array_to_string(w[i:], ' ') AS phrase FROM (SELECT job_id, w, unnest(range(1, len(w) + 1)) AS i FROM runs))
  WHERE phrase <> '' GROUP BY phrase
),
typed AS (
  SELECT DISTINCT trim(regexp_replace(keyword, '\s+', ' ', 'g')) AS typed FROM search_requests WHERE keyword IS NOT NULL
)
SELECT typed, CAST(row_number() OVER (PARTITION BY typed ORDER BY postings DESC, phrase) AS INT) AS rank, phrase, postings
FROM typed JOIN phrases ON starts_with(phrase, typed)
WHERE length(typed) BETWEEN 2 AND 50
QUALIFY rank <= 10
