"""Brute-force SQL statements of the behavior jobs, used by the tests to check the bucketed window plans.

Trailing windows are spelled out as self-joins on the key with explicit time
bounds, with no attention to scale.
"""

CURRENT = """
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
)"""

POLARITY_BURSTS_SQL = f"""
WITH {CURRENT}, f AS (SELECT review_id, upper(trim(product_id)) AS product_id, rating, ts FROM cur WHERE ts IS NOT NULL),
c AS (
  SELECT a.review_id, a.product_id,
    count(*) FILTER (WHERE b.rating >= 4 AND b.ts >= a.ts - INTERVAL 1 HOUR) AS ps,
    count(*) FILTER (WHERE b.rating >= 4) AS pl,
    count(*) FILTER (WHERE b.rating <= 2 AND b.ts >= a.ts - INTERVAL 1 HOUR) AS ns,
    count(*) FILTER (WHERE b.rating <= 2) AS nl
  FROM f a JOIN f b ON a.product_id = b.product_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
  GROUP BY a.review_id, a.product_id
), k AS (SELECT *, ps >= 10 AND 8 * ps > pl AS pb, ns >= 10 AND 8 * ns > nl AS nb FROM c)
SELECT review_id, product_id, CASE WHEN pb AND nb THEN 'mixed' WHEN pb THEN 'positive' ELSE 'negative' END AS burst_type,
       ps AS positive_hour, ns AS negative_hour
FROM k WHERE pb OR nb
"""

NEW_ACCOUNT_ACTIVITY_SQL = f"""
WITH {CURRENT}, f AS (SELECT review_id, reviewer_id, upper(trim(product_id)) AS p, ts FROM cur WHERE ts IS NOT NULL),
fi AS (SELECT reviewer_id, min(ts) AS first_ts FROM f GROUP BY 1),
c AS (
  SELECT a.review_id, a.reviewer_id, a.ts, count(*) AS n, count(DISTINCT b.p) AS np
  FROM f a JOIN f b ON a.reviewer_id = b.reviewer_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
  GROUP BY a.review_id, a.reviewer_id, a.ts
)
SELECT c.review_id, c.reviewer_id, c.n AS day_count, c.np AS day_products
FROM c JOIN fi USING (reviewer_id)
WHERE c.ts - fi.first_ts <= INTERVAL 7 DAY AND (c.n >= 10 OR c.np >= 5)
"""

SPAM_ACCOUNTS_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT c.review_id, c.reviewer_id, upper(trim(c.product_id)) AS p, c.ts, coalesce(c.seller_id, pr.seller_id) AS s
  FROM cur c LEFT JOIN products pr ON upper(trim(pr.product_id)) = upper(trim(c.product_id))
  WHERE c.ts IS NOT NULL
), pairs AS (
  SELECT a.review_id, a.reviewer_id, b.p, b.s FROM f a JOIN f b
    ON a.reviewer_id = b.reviewer_id AND b.ts >= a.ts - INTERVAL 72 HOUR AND b.ts < a.ts
  UNION ALL
  SELECT review_id, reviewer_id, p, s FROM f
)
SELECT review_id, reviewer_id, count(*) AS window_reviews, count(DISTINCT p) AS window_products, count(DISTINCT s) AS window_sellers
FROM pairs GROUP BY review_id, reviewer_id
HAVING count(*) >= 5 AND count(DISTINCT p) >= 3 AND count(DISTINCT s) >= 2
"""

RATING_OUTLIERS_SQL = f"""
WITH {CURRENT}, v AS (
  SELECT review_id, reviewer_id, upper(trim(product_id)) AS product_id, rating FROM cur WHERE rating BETWEEN 1 AND 5
), rv AS (
  SELECT a.review_id, count(*) AS n, avg(b.rating) AS m, stddev_samp(b.rating) AS sd
  FROM v a JOIN v b ON a.reviewer_id = b.reviewer_id AND a.review_id <> b.review_id GROUP BY a.review_id
), pv AS (
  SELECT a.review_id, count(*) AS n, avg(b.rating) AS m, stddev_samp(b.rating) AS sd
  FROM v a JOIN v b ON a.product_id = b.product_id AND a.review_id <> b.review_id GROUP BY a.review_id
), t AS (
  SELECT v.review_id, v.rating,
    coalesce(rv.n >= 5 AND rv.sd > 0 AND abs(v.rating - rv.m) > 2 * rv.sd, false) AS by_reviewer, rv.m AS rm, rv.sd AS rsd,
    coalesce(pv.n >= 5 AND pv.sd > 0 AND abs(v.rating - pv.m) > 2 * pv.sd, false) AS by_product, pv.m AS pm, pv.sd AS psd
  FROM v LEFT JOIN rv USING (review_id) LEFT JOIN pv USING (review_id)
)
SELECT review_id, CASE WHEN by_reviewer THEN 'reviewer' ELSE 'product' END AS basis, rating,
       CASE WHEN by_reviewer THEN rm ELSE pm END AS mean, CASE WHEN by_reviewer THEN rsd ELSE psd END AS sd
FROM t WHERE by_reviewer OR by_product
"""

IP_ACTIVITY_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT review_id, reviewer_id, upper(trim(product_id)) AS p, ts, trim(ip) AS ip FROM cur
  WHERE ts IS NOT NULL AND ip IS NOT NULL AND trim(ip) <> ''
), c AS (
  SELECT a.review_id, a.ip,
    count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 60 MINUTE) AS n60,
    count(DISTINCT b.p) FILTER (WHERE b.ts >= a.ts - INTERVAL 60 MINUTE) AS p60,
    count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 30 MINUTE) AS n30,
    count(DISTINCT b.reviewer_id) FILTER (WHERE b.ts >= a.ts - INTERVAL 30 MINUTE) AS u30
  FROM f a JOIN f b ON a.ip = b.ip AND b.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts
  GROUP BY a.review_id, a.ip
), r AS (
  SELECT review_id, ip, list_filter([CASE WHEN n60 > 5 AND p60 >= 3 THEN 'many_products' END,
                                    CASE WHEN n30 > 10 AND u30 > 5 THEN 'many_accounts' END], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT review_id, ip, reasons FROM r WHERE len(reasons) > 0
"""

RAPID_NEW_ACCOUNT_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT c.review_id, c.reviewer_id, c.ts, a.created_at FROM cur c JOIN reviewers a USING (reviewer_id)
  WHERE c.ts IS NOT NULL
), c AS (
  SELECT x.review_id, x.reviewer_id,
    1 + (SELECT count(*) FROM f y WHERE y.reviewer_id = x.reviewer_id AND y.ts >= x.ts - INTERVAL 60 MINUTE AND y.ts < x.ts) AS hour_count
  FROM f x
  WHERE x.created_at IS NOT NULL AND x.ts >= x.created_at AND x.ts < x.created_at + INTERVAL 24 HOUR
)
SELECT * FROM c WHERE hour_count > 5
"""

HOURS = f"""
{CURRENT}, f AS (SELECT review_id, upper(trim(product_id)) AS product_id, ts FROM cur WHERE ts IS NOT NULL),
h AS (SELECT product_id, date_trunc('hour', ts) AS window_start, count(*) AS n FROM f GROUP BY 1, 2)"""

VOLUME_ZSCORE_SQL = f"""
WITH {HOURS}, s AS (
  SELECT a.product_id, a.window_start, a.n AS review_count, count(b.n) AS k, avg(b.n) AS m, stddev_pop(b.n) AS sd,
         count(b.n) * a.n - sum(b.n) AS above, count(b.n) * sum(b.n * b.n) - sum(b.n) * sum(b.n) AS spread  -- whole numbers, so the limit is exact
  FROM h a JOIN h b ON a.product_id = b.product_id AND b.window_start >= a.window_start - INTERVAL 7 DAY AND b.window_start < a.window_start
  GROUP BY 1, 2, 3
)
SELECT product_id, window_start, review_count, m AS baseline_mean, sd AS baseline_sd,
       CASE WHEN spread > 0 THEN (review_count - m) / sd ELSE 10.0 END AS z
FROM s WHERE k >= 2 AND above > 0 AND (spread = 0 OR above * above > 9 * spread)
"""

ROLLING_VELOCITY_SQL = f"""
WITH {HOURS}
SELECT h.product_id, h.window_start, h.n AS hour_count,
  (SELECT count(*) FROM f WHERE f.product_id = h.product_id AND f.ts >= h.window_start - INTERVAL 23 HOUR AND f.ts < h.window_start + INTERVAL 1 HOUR) AS day_count,
  (SELECT count(*) FROM f WHERE f.product_id = h.product_id AND f.ts >= h.window_start - INTERVAL 167 HOUR AND f.ts < h.window_start + INTERVAL 1 HOUR) / 168.0 AS week_mean
FROM h
"""

PRODUCT_RATE_SPIKE_SQL = f"""
WITH {CURRENT}, f AS (SELECT review_id, upper(trim(product_id)) AS product_id, ts FROM cur WHERE ts IS NOT NULL),
e AS (
  SELECT product_id, to_timestamp(floor(epoch(ts) / 300) * 300 + 300) AT TIME ZONE 'UTC' AS window_end, review_id FROM f
), c AS (
  SELECT product_id, window_end, count(*) AS window_count, list_sort(list(review_id)) AS review_ids FROM e
  WHERE window_end BETWEEN TIMESTAMP '2024-03-01 00:05:00' AND TIMESTAMP '2024-05-31 00:00:00'
  GROUP BY 1, 2
), b AS (
  SELECT c.product_id, c.window_end, c.window_count, c.review_ids,
    (SELECT count(*) FROM f WHERE f.product_id = c.product_id AND f.ts >= c.window_end - INTERVAL 24 HOUR AND f.ts < c.window_end) AS day_count
  FROM c
)
SELECT product_id, window_end, window_count, day_count, review_ids FROM b WHERE day_count > 0 AND 96 * window_count > day_count
"""

TRAILING_VELOCITY_SQL = f"""
WITH {CURRENT}, r AS (
  SELECT rule_id, json_extract_string(params, '$.key') AS key, CAST(json_extract_string(params, '$.window') AS INTERVAL) AS w,
         coalesce(json_extract_string(params, '$.op'), '>') AS op, CAST(json_extract_string(params, '$.n') AS BIGINT) AS n,
         coalesce(CAST(json_extract_string(params, '$.others') AS BOOLEAN), false) AS others
  FROM rules WHERE enabled AND rule_type = 'trailing_velocity'
), k AS (
  SELECT r.rule_id, r.w, r.op, r.n, r.others, c.review_id, c.ts,
         CASE r.key WHEN 'product_id' THEN upper(trim(c.product_id)) WHEN 'reviewer_id' THEN nullif(trim(c.reviewer_id), '')
                    WHEN 'ip' THEN nullif(trim(c.ip), '') END AS key_value
  FROM r, cur c WHERE c.ts IS NOT NULL
), c AS (
  SELECT a.rule_id, a.review_id, a.key_value, any_value(a.op) AS op, any_value(a.n) AS n,
         count(*) - CASE WHEN any_value(a.others) THEN 1 ELSE 0 END AS window_count
  FROM k a JOIN k b ON a.rule_id = b.rule_id AND a.key_value = b.key_value AND b.ts BETWEEN a.ts - a.w AND a.ts
  WHERE a.key_value IS NOT NULL
  GROUP BY a.rule_id, a.review_id, a.key_value
)
SELECT review_id, rule_id, key_value, window_count FROM c
WHERE (op = '>' AND window_count > n) OR (op = '>=' AND window_count >= n)
"""
