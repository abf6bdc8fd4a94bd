-- Each application with the newest click on its job by its user that isn't later.
WITH app AS (
  SELECT DISTINCT ON (seq) seq, user_id, job_id, ts FROM interactions
  WHERE behavior = 'apply' AND user_id IS NOT NULL AND job_id IS NOT NULL
),
clk AS (SELECT DISTINCT ON (click_id) * FROM result_clicks),
best AS (
  SELECT a.seq, c.click_id, c.clicked_at, c.request_id
  FROM app a JOIN clk c ON c.user_id = a.user_id AND c.job_id = a.job_id AND c.clicked_at <= a.ts
  WHERE a.user_id NOT IN ('', 'String')
  QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY c.clicked_at DESC, c.click_id DESC) = 1
)
SELECT a.seq, a.user_id, a.job_id, a.ts,
  CASE WHEN b.click_id IS NULL THEN 'none' WHEN b.request_id IS NULL THEN 'feed' ELSE 'search' END AS source,
  b.click_id, b.clicked_at, b.request_id, r.keyword
FROM app a LEFT JOIN best b USING (seq) LEFT JOIN search_requests r ON r.request_id = b.request_id
