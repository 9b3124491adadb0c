"""Brute-force SQL statements of the account jobs, used by the tests to check the aggregation plans."""

CURRENT = """
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
)"""

AS_OF = "TIMESTAMP '2024-05-31 00:00:00'"

UPTO = f"""
f AS (
  SELECT c.review_id, c.reviewer_id, upper(trim(c.product_id)) AS product_id, c.rating, c.ts,
         nullif(lower(trim(p.category)), '') AS category, p.brand
  FROM cur c LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
  WHERE c.ts IS NOT NULL AND c.ts <= {AS_OF}
)"""

REVIEWER_PROFILES_SQL = f"""
WITH {CURRENT}, {UPTO}, cats AS (
  SELECT reviewer_id, map_from_entries(list(struct_pack(k := category, v := n))) AS category_counts
  FROM (SELECT reviewer_id, category, count(*) AS n FROM f WHERE category IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT reviewer_id, count(*) AS review_count,
       coalesce(sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5), 0) AS rating_sum,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rating_mean,
       min(ts) AS first_ts, max(ts) AS last_ts, coalesce(any_value(cats.category_counts), MAP {{}}) AS category_counts,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT brand) AS distinct_brands,
       count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 1 DAY) AS count_1d,
       count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 7 DAY) AS count_7d,
       count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 30 DAY) AS count_30d
FROM f LEFT JOIN cats USING (reviewer_id)
GROUP BY reviewer_id
"""

REVIEW_FARMING_SQL = f"""
WITH {CURRENT}, {UPTO}, w AS (
  SELECT reviewer_id, count(*) AS reviews_30d, count(DISTINCT category) AS categories_30d
  FROM f WHERE ts >= {AS_OF} - INTERVAL 30 DAY GROUP BY 1
), r AS (
  SELECT *, list_filter([CASE WHEN reviews_30d >= 100 THEN 'high_volume' END,
                         CASE WHEN categories_30d >= 5 THEN 'many_categories' END], lambda x: x IS NOT NULL) AS reasons
  FROM w
)
SELECT * FROM r WHERE len(reasons) > 0
"""

RATING_BIAS_SQL = f"""
WITH {CURRENT}, a AS (
  SELECT c.reviewer_id, c.rating, coalesce(nullif(lower(trim(p.category)), ''), 'unknown') AS category
  FROM cur c LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
), per AS (
  SELECT reviewer_id, count(*) AS n,
         greatest(count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 5)) / count(*) AS extreme_share
  FROM a GROUP BY 1 HAVING count(*) >= 3
), top AS (
  SELECT reviewer_id, arg_max(category, struct_pack(n := n, c := -1)) AS top_category FROM (
    SELECT reviewer_id, category, count(*) AS n FROM a GROUP BY 1, 2
  ) GROUP BY 1
), tc AS (
  SELECT reviewer_id, category AS top_category, n FROM (
    SELECT reviewer_id, category, count(*) AS n,
           row_number() OVER (PARTITION BY reviewer_id ORDER BY count(*) DESC, category) AS k
    FROM a GROUP BY 1, 2
  ) WHERE k = 1
), r AS (
  SELECT per.reviewer_id, per.extreme_share, tc.top_category, tc.n / per.n AS top_share,
         list_filter([CASE WHEN per.extreme_share > 0.9 THEN 'extreme_ratings' END,
                      CASE WHEN tc.n / per.n > 0.8 THEN 'category_focus' END], lambda x: x IS NOT NULL) AS reasons
  FROM per JOIN tc USING (reviewer_id)
)
SELECT *, CASE WHEN list_contains(reasons, 'extreme_ratings') THEN 0.9 WHEN list_contains(reasons, 'category_focus') THEN 0.6 END AS score
FROM r WHERE len(reasons) > 0
"""

DAILY_ACCOUNT_FLAGS_SQL = f"""
WITH {CURRENT}, f AS (SELECT * FROM cur WHERE ts IS NOT NULL AND ts <= {AS_OF}),
busy AS (
  SELECT reviewer_id, CAST(ts AS DATE) AS d FROM f GROUP BY 1, 2 HAVING count(*) >= 3
), busy_ids AS (
  SELECT f.reviewer_id, f.review_id FROM f JOIN busy ON busy.reviewer_id = f.reviewer_id AND busy.d = CAST(f.ts AS DATE)
), five AS (
  SELECT reviewer_id FROM f GROUP BY 1
  HAVING floor((epoch_us({AS_OF}) - epoch_us(min(ts))) / 86400000000.0) <= 30 AND count(*) >= 3
     AND count(*) FILTER (WHERE rating = 5) >= 0.8 * count(*)
), five_ids AS (
  SELECT f.reviewer_id, f.review_id FROM f JOIN five USING (reviewer_id)
), ids AS (
  SELECT reviewer_id, list_sort(list(DISTINCT review_id)) AS review_ids FROM (SELECT * FROM busy_ids UNION ALL SELECT * FROM five_ids) GROUP BY 1
)
SELECT reviewer_id,
       list_filter([CASE WHEN reviewer_id IN (SELECT reviewer_id FROM busy) THEN 'busy_day' END,
                    CASE WHEN reviewer_id IN (SELECT reviewer_id FROM five) THEN 'new_five_star' END], lambda x: x IS NOT NULL) AS reasons,
       review_ids
FROM ids
"""

NEW_ACCOUNT_VOLUME_SQL = f"""
WITH {CURRENT}, f AS (SELECT * FROM cur WHERE ts IS NOT NULL AND ts <= {AS_OF}),
per AS (
  SELECT a.reviewer_id,
         CAST(floor((epoch_us({AS_OF}) - epoch_us(a.created_at)) / 86400000000.0) AS INTEGER) AS account_age_days,
         count(f.review_id) AS total_reviews,
         count(f.review_id) FILTER (WHERE f.ts >= {AS_OF} - INTERVAL 24 HOUR) AS day_reviews
  FROM reviewers a LEFT JOIN f USING (reviewer_id) GROUP BY a.reviewer_id, a.created_at
), r AS (
  SELECT *,
    list_filter([CASE WHEN account_age_days <= 14 AND total_reviews >= 20 THEN 'young_heavy' END,
                 CASE WHEN account_age_days <= 7 AND total_reviews > 5 THEN 'young_many' END,
                 CASE WHEN account_age_days < 7 AND day_reviews > 5 THEN 'young_daily' END], lambda x: x IS NOT NULL) AS reasons
  FROM per
)
SELECT *, CASE WHEN list_contains(reasons, 'young_many') OR list_contains(reasons, 'young_daily') THEN 0.8 END AS score
FROM r WHERE len(reasons) > 0
"""

SUSPICIOUS_ACCOUNTS_SQL = f"""
WITH {CURRENT}, {UPTO}, per AS (
  SELECT reviewer_id, count(*) AS n,
         bool_and(coalesce(rating = 5, false)) AS all5, bool_and(coalesce(rating = 1, false)) AS all1,
         count(DISTINCT category) AS cats
  FROM f GROUP BY 1
), burst AS (
  SELECT DISTINCT reviewer_id FROM (
    SELECT reviewer_id, ts, lead(ts, 4) OVER (PARTITION BY reviewer_id ORDER BY ts) AS ts5 FROM f
  ) WHERE ts5 - ts < INTERVAL 24 HOUR
), a AS (
  SELECT r.reviewer_id, floor((epoch_us({AS_OF}) - epoch_us(r.created_at)) / 86400000000.0) AS age,
         coalesce(per.n, 0) AS n, per.all5, per.all1, per.cats, burst.reviewer_id IS NOT NULL AS has_burst
  FROM reviewers r LEFT JOIN per USING (reviewer_id) LEFT JOIN burst USING (reviewer_id)
), x AS (
  SELECT reviewer_id,
    list_filter([CASE WHEN age < 7 THEN 'new_account' END,
                 CASE WHEN age < 7 AND has_burst THEN 'new_account_burst' END,
                 CASE WHEN n >= 1 AND all5 AND cats >= 3 THEN 'five_star_spread' END,
                 CASE WHEN n >= 2 AND all1 THEN 'one_star_only' END], lambda x: x IS NOT NULL) AS reasons
  FROM a
)
SELECT reviewer_id, reasons, CASE WHEN len(reasons) = 0 THEN 'Low' WHEN len(reasons) = 1 THEN 'Medium' ELSE 'High' END AS confidence
FROM x
"""

REVIEWER_SPIKE_SQL = f"""
WITH {CURRENT}, f AS (SELECT * FROM cur WHERE ts IS NOT NULL AND ts <= {AS_OF}),
w AS (
  SELECT reviewer_id,
         count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 1 HOUR) AS hour_count,
         count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 7 DAY) AS week_count,
         arg_max(review_id, struct_pack(t := ts, r := review_id)) AS newest_review_id
  FROM f GROUP BY 1
)
SELECT * FROM w WHERE week_count >= 10 AND 168 * hour_count > 3 * week_count
"""

PRODUCT_GROWTH_SPIKE_SQL = f"""
WITH {CURRENT}, f AS (SELECT review_id, upper(trim(product_id)) AS product_id, ts FROM cur WHERE ts IS NOT NULL AND ts <= {AS_OF}),
p AS (
  SELECT product_id,
         count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 24 HOUR) AS c,
         count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 8 DAY AND ts < {AS_OF} - INTERVAL 24 HOUR) AS b
  FROM f GROUP BY 1
)
SELECT f.review_id, f.product_id, p.c AS current_count, p.b AS baseline_count
FROM f JOIN p USING (product_id)
WHERE f.ts >= {AS_OF} - INTERVAL 24 HOUR
  AND ((p.b = 0 AND p.c > 50) OR (p.b > 0 AND p.c - p.b >= 50 AND (p.c - p.b) >= 2 * p.b))
"""

NEW_PRODUCT_VOLUME_SQL = f"""
WITH {CURRENT}, f AS (SELECT review_id, upper(trim(product_id)) AS product_id, rating, ts FROM cur WHERE ts IS NOT NULL AND ts <= {AS_OF}),
pr AS (
  SELECT upper(trim(product_id)) AS product_id, launched_at FROM products
  WHERE launched_at IS NOT NULL
    AND floor((epoch_us({AS_OF}) - epoch_us(launched_at)) / 86400000000.0) BETWEEN 0 AND 60
)
SELECT pr.product_id, pr.launched_at, count(*) AS review_count, avg(f.rating) FILTER (WHERE f.rating BETWEEN 1 AND 5) AS mean_rating
FROM pr JOIN f ON f.product_id = pr.product_id AND f.ts >= pr.launched_at
GROUP BY pr.product_id, pr.launched_at
HAVING count(*) >= 20 AND avg(f.rating) FILTER (WHERE f.rating BETWEEN 1 AND 5) >= 4.5
"""

SELLER_AFFINITY_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT c.reviewer_id, upper(trim(c.product_id)) AS product_id, c.rating, coalesce(c.seller_id, p.seller_id) AS seller_id
  FROM cur c LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
  WHERE c.ts IS NOT NULL
)
SELECT reviewer_id, seller_id, count(*) AS reviews, count(DISTINCT product_id) AS products,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM f WHERE seller_id IS NOT NULL GROUP BY 1, 2
HAVING count(*) >= 10 AND count(DISTINCT product_id) >= 3 AND avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) >= 4
"""

IP_PROFILES_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT reviewer_id, trim(ip) AS ip FROM cur
  WHERE ts IS NOT NULL AND ts <= {AS_OF} AND ts >= {AS_OF} - INTERVAL 24 HOUR AND ip IS NOT NULL AND trim(ip) <> ''
), listed AS (
  SELECT DISTINCT lower(trim(value)) AS v FROM blocklist
  WHERE upper(trim(entity_type)) IN ('IP', 'IP_ADDRESS') AND active IS DISTINCT FROM false
    AND (expires_at IS NULL OR expires_at > {AS_OF})
), p AS (
  SELECT ip, count(DISTINCT reviewer_id) AS accounts, count(*) AS reviews, lower(ip) IN (SELECT v FROM listed) AS listed
  FROM f GROUP BY ip
)
SELECT ip, accounts, reviews, listed, CASE WHEN listed THEN 'critical' ELSE 'high' END AS severity
FROM p WHERE listed OR accounts > 5
"""

ACCOUNT_CLUSTERS_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT DISTINCT upper(trim(product_id)) AS product_id, reviewer_id FROM cur
  WHERE ts IS NOT NULL AND ts <= {AS_OF} AND ts >= {AS_OF} - INTERVAL 24 HOUR
), young AS (
  SELECT reviewer_id FROM reviewers WHERE created_at >= {AS_OF} - INTERVAL 7 DAY
), listed AS (
  SELECT DISTINCT lower(trim(value)) AS v FROM blocklist
  WHERE upper(trim(entity_type)) IN ('ACCOUNT', 'REVIEWER_ID') AND active IS DISTINCT FROM false
    AND (expires_at IS NULL OR expires_at > {AS_OF})
), s AS (
  SELECT product_id, reviewer_id,
         reviewer_id IN (SELECT reviewer_id FROM young) OR lower(reviewer_id) IN (SELECT v FROM listed) AS susp
  FROM f
), p AS (
  SELECT product_id, count(*) AS reviewers, count(*) FILTER (WHERE susp) AS suspicious,
         coalesce(list_sort(list(reviewer_id) FILTER (WHERE susp)), []) AS suspicious_ids
  FROM s GROUP BY 1
)
SELECT * FROM p WHERE suspicious > 3 AND suspicious > 0.5 * reviewers
"""

SHARED_ORIGIN_FLAG_REFRESH_SQL = f"""
WITH {CURRENT}, f AS (
  SELECT review_id, ts, nullif(trim(ip), '') AS ip, nullif(trim(device_id), '') AS device_id FROM cur
  WHERE ts BETWEEN {AS_OF} - INTERVAL 24 HOUR AND {AS_OF}
), k AS (
  SELECT 'ip' AS key_kind, ip AS key_value, review_id, ts FROM f WHERE ip IS NOT NULL
  UNION ALL SELECT 'device_id', device_id, review_id, ts FROM f WHERE device_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY key_kind, key_value ORDER BY ts DESC, review_id DESC) AS k FROM k
)
SELECT key_kind, key_value, count(*) AS review_count, arg_min(review_id, k) AS newest_review_id,
       list(review_id ORDER BY k) FILTER (WHERE k <= 5) AS evidence
FROM r GROUP BY 1, 2 HAVING count(*) >= 5
"""

BEHAVIOR_POINTS = f"""
bp AS (
  SELECT c.reviewer_id, c.ts, c.rating, c.verified, nullif(lower(trim(p.category)), '') AS category
  FROM cur c LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
  WHERE c.ts IS NOT NULL AND c.ts <= {AS_OF}
), bb AS (
  SELECT DISTINCT reviewer_id FROM (
    SELECT reviewer_id, ts, lead(ts, 5) OVER (PARTITION BY reviewer_id ORDER BY ts) AS ts6 FROM bp
  ) WHERE ts6 - ts < INTERVAL 24 HOUR
), bs AS (
  SELECT reviewer_id,
    reviewer_id IN (SELECT reviewer_id FROM bb) AS burst,
    count(*) FILTER (WHERE verified IS DISTINCT FROM true) >= 0.7 * count(*) AS unverified,
    count(*) >= 3 AND count(DISTINCT category) < 3 AS narrow,
    coalesce(greatest(count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 5))
             >= 0.9 * count(*) FILTER (WHERE rating BETWEEN 1 AND 5)
             AND count(*) FILTER (WHERE rating BETWEEN 1 AND 5) > 0, false) AS extreme
  FROM bp GROUP BY 1
), scores AS (
  SELECT reviewer_id,
    CAST(20 * burst::INT + 30 * unverified::INT + 15 * narrow::INT + 25 * extreme::INT AS INTEGER) AS score,
    list_filter([CASE WHEN burst THEN 'burst' END, CASE WHEN unverified THEN 'unverified' END,
                 CASE WHEN narrow THEN 'narrow' END, CASE WHEN extreme THEN 'extreme' END], lambda x: x IS NOT NULL) AS reasons
  FROM bs
)"""

REVIEWER_BEHAVIOR_SCORE_SQL = f"""
WITH {CURRENT}, {BEHAVIOR_POINTS}
SELECT * FROM scores
"""

REVIEWER_OUTLIERS_SQL = f"""
WITH {CURRENT}, f AS (SELECT * FROM cur WHERE ts IS NOT NULL AND ts <= {AS_OF}),
per AS (
  SELECT reviewer_id,
    count(*) FILTER (WHERE ts >= {AS_OF} - INTERVAL 30 DAY) AS n30,
    count(DISTINCT upper(trim(product_id))) FILTER (WHERE ts >= {AS_OF} - INTERVAL 30 DAY) AS p30,
    avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rm
  FROM f GROUP BY 1
), g AS (SELECT avg(rm) AS gm, stddev_samp(rm) AS gsd FROM per),
z AS (SELECT per.*, CASE WHEN g.gsd > 0 THEN (rm - g.gm) / g.gsd END AS z FROM per, g),
r AS (
  SELECT reviewer_id, n30, p30, z,
    list_filter([CASE WHEN n30 > 50 THEN 'high_volume' END, CASE WHEN n30 > 20 AND p30 < 5 THEN 'narrow_volume' END,
                 CASE WHEN z > 3 THEN 'rating_z' END], lambda x: x IS NOT NULL) AS reasons,
    (CASE WHEN n30 > 50 THEN 0.4 ELSE 0 END) + (CASE WHEN n30 > 20 AND p30 < 5 THEN 0.5 ELSE 0 END) AS score
  FROM z
)
SELECT * FROM r WHERE len(reasons) > 0
"""

SELLER_RISK_SQL = f"""
WITH {CURRENT}, {BEHAVIOR_POINTS}, f AS (
  SELECT c.review_id, c.reviewer_id, coalesce(c.seller_id, p.seller_id) AS seller_id
  FROM cur c LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
  WHERE c.ts IS NOT NULL
), flagged AS (SELECT DISTINCT review_id FROM decisions WHERE lower(trim(action)) = 'flag'),
susp AS (SELECT reviewer_id FROM scores WHERE score > 0),
x AS (
  SELECT f.*, f.review_id IN (SELECT review_id FROM flagged) AS fl, f.reviewer_id IN (SELECT reviewer_id FROM susp) AS sr
  FROM f WHERE seller_id IS NOT NULL
), s AS (
  SELECT seller_id, count(*) AS review_count, count(*) FILTER (WHERE fl) / count(*) AS flagged_share,
         count(*) FILTER (WHERE sr) / count(*) AS suspicious_author_share,
         count(DISTINCT reviewer_id) FILTER (WHERE sr) AS suspicious_reviewers
  FROM x GROUP BY 1 HAVING count(*) >= 10
)
SELECT *, CAST((CASE WHEN flagged_share >= 0.3 THEN 40 ELSE 0 END) + (CASE WHEN suspicious_author_share >= 0.2 THEN 30 ELSE 0 END)
               + (CASE WHEN suspicious_reviewers >= 3 THEN 20 ELSE 0 END) AS INTEGER) AS score
FROM s
"""
