"""Brute-force statements of the history, device and report jobs, for comparison in tests."""

CURRENT = """
WITH RECURSIVE cur AS (
  SELECT * REPLACE (upper(trim(product_id)) AS product_id)
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
)
"""

PAGE_REVIEW_HISTORY_SQL = CURRENT + """
, longest AS (
  (SELECT 'product' AS kind, product_id AS id FROM cur WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
  UNION ALL
  (SELECT 'reviewer', reviewer_id FROM cur WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id ORDER BY count(*) DESC, reviewer_id LIMIT 1)
), ranked AS (
  SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY ts DESC NULLS LAST, review_id) AS position, cur.*
  FROM longest JOIN cur ON id = CASE kind WHEN 'product' THEN product_id ELSE reviewer_id END
)
SELECT kind, position, review_id, product_id, reviewer_id, rating, ts,
       review_id IN (SELECT review_id FROM decisions WHERE lower(trim(action)) = 'flag' AND review_id IS NOT NULL) AS is_flagged
FROM ranked WHERE position BETWEEN 21 AND 40
"""

SHARED_ORIGIN_DEVICES_SQL = CURRENT + """
, used AS (
  SELECT device_id, reviewer_id, ts FROM cur WHERE ts IS NOT NULL AND device_id <> ''
), days AS (
  SELECT a.device_id, a.ts AS day_end, count(DISTINCT b.reviewer_id) AS accounts, count(*) AS reviews,
         list_sort(list(DISTINCT b.reviewer_id) FILTER (b.reviewer_id IS NOT NULL)) AS reviewer_ids
  FROM (SELECT DISTINCT device_id, ts FROM used) a JOIN used b ON a.device_id = b.device_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
  GROUP BY a.device_id, a.ts
)
SELECT device_id, accounts, day_end, reviews, reviewer_ids, accounts > 5 AS is_flagged
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY accounts DESC, day_end) AS k FROM days) WHERE k = 1 AND accounts >= 2
"""

ACCOUNT_RINGS_SQL = CURRENT + """
, used AS (
  SELECT DISTINCT reviewer_id, device_id FROM cur WHERE reviewer_id IS NOT NULL AND device_id <> ''
), links AS (
  SELECT DISTINCT a.reviewer_id AS a, b.reviewer_id AS b FROM used a JOIN used b USING (device_id)
), reach(a, b) AS (
  SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), rings AS (
  SELECT a AS reviewer_id, min(b) AS ring_id FROM reach GROUP BY a HAVING count(*) > 1
), totals AS (
  SELECT ring_id, count(DISTINCT reviewer_id) AS accounts, count(DISTINCT nullif(device_id, '')) AS devices, count(*) AS reviews
  FROM rings JOIN cur USING (reviewer_id) GROUP BY ring_id
)
SELECT reviewer_id, ring_id, accounts, devices, reviews FROM rings JOIN totals USING (ring_id)
"""
