"""Brute-force SQL statements of the table jobs' results, used by the tests to check the Spark plans.

Each statement reads the raw tables under their own names and spells out the
job's rules literally (correlated subqueries, window functions), with no
attention to scale.
"""

CURRENT = """
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
)"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH {CURRENT}, k AS (
  SELECT review_id, reviewer_id, ts, lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g')) AS key FROM cur
), g AS (
  SELECT key, count(*) AS group_size, count(DISTINCT reviewer_id) AS group_reviewers,
         arg_min(review_id, (ts IS NULL, ts, review_id)) AS first_review_id
  FROM k WHERE key IS NOT NULL AND key <> '' GROUP BY key
)
SELECT k.review_id, g.group_size, g.group_reviewers, g.first_review_id
FROM k JOIN g USING (key)
WHERE EXISTS (SELECT 1 FROM k o WHERE o.key = k.key AND o.reviewer_id <> k.reviewer_id)
"""

REVIEWS_WITHOUT_PURCHASE_SQL = f"""
WITH {CURRENT}
SELECT review_id, reviewer_id, upper(trim(product_id)) AS product_id, verified FROM cur c
WHERE NOT EXISTS (
  SELECT 1 FROM purchases p WHERE p.reviewer_id = c.reviewer_id AND upper(trim(p.product_id)) = upper(trim(c.product_id))
)
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {CURRENT}
SELECT upper(trim(product_id)) AS product_id,
       count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS total
FROM cur GROUP BY 1
"""

DECISIONS = """
d AS (
  SELECT DISTINCT event_id, review_id, actor, action, status, category, note, ts FROM decisions
), dn AS (
  SELECT *, lower(trim(status)) AS status_n FROM d
)"""

AUDIT_TRAIL_SQL = f"""
WITH {DECISIONS}
SELECT event_id, review_id,
       CAST(row_number() OVER (PARTITION BY review_id ORDER BY ts, event_id) AS INTEGER) AS seq,
       lower(action) AS action, actor,
       lag(status_n) OVER (PARTITION BY review_id ORDER BY ts, event_id) AS old_status,
       status_n AS new_status, ts
FROM dn
"""

MODERATION_APPLY_DECISIONS_SQL = f"""
WITH {CURRENT}, {DECISIONS}, v AS (
  SELECT * FROM dn WHERE status_n IN ('flagged', 'needs_investigation', 'abusive', 'legitimate', 'removed')
                     AND review_id IN (SELECT review_id FROM cur)
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ts DESC, event_id DESC) AS k FROM v) WHERE k = 1
)
SELECT review_id, status_n AS status, actor AS analyst, note, ts AS decided_at,
       CASE WHEN status_n = 'abusive' THEN category END AS category, status_n = 'removed' AS is_deleted
FROM l
"""

FLAGS = """
fl AS (
  SELECT DISTINCT event_id, review_id, coalesce(category, 'other') AS category, ts AS flagged_at
  FROM decisions WHERE lower(trim(action)) = 'flag'
)"""

FLAG_TREND_SQL = f"""
WITH {FLAGS}, days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-06-01', INTERVAL 1 DAY) AS t(d)
)
SELECT day, count(fl.event_id) AS flags, count(fl.event_id) FILTER (WHERE fl.category = 'spam') AS spam_flags
FROM days LEFT JOIN fl ON CAST(fl.flagged_at AS DATE) = days.day
GROUP BY day
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH {FLAGS}, k AS (
  SELECT * FROM fl WHERE flagged_at >= TIMESTAMP '2024-04-01' AND flagged_at < TIMESTAMP '2024-05-01'
)
SELECT category, count(*) AS flags, count(DISTINCT review_id) AS reviews, count(*) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY category
"""

TOP_FLAGGED_PRODUCTS_SQL = f"""
WITH {CURRENT}, {FLAGS}, p AS (
  SELECT upper(trim(c.product_id)) AS product_id, count(DISTINCT c.review_id) AS flagged_reviews, count(*) AS flags
  FROM cur c JOIN fl ON fl.review_id = c.review_id GROUP BY 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY flagged_reviews DESC, product_id) AS INTEGER) AS rank FROM p
)
SELECT r.product_id, pr.name, r.flagged_reviews, r.flags, r.rank
FROM r LEFT JOIN products pr ON upper(trim(pr.product_id)) = r.product_id
WHERE r.rank <= 10
"""

NEW_ACCOUNT_NO_ORDERS_SQL = f"""
WITH {CURRENT}
SELECT c.review_id, c.reviewer_id,
       CAST(floor((epoch_us(TIMESTAMP '2024-05-31 00:00:00') - epoch_us(a.created_at)) / 86400000000.0) AS INTEGER) AS account_age_days,
       a.total_orders
FROM cur c JOIN reviewers a USING (reviewer_id)
WHERE c.ts BETWEEN TIMESTAMP '2024-05-30 00:00:00' AND TIMESTAMP '2024-05-31 00:00:00'
  AND floor((epoch_us(TIMESTAMP '2024-05-31 00:00:00') - epoch_us(a.created_at)) / 86400000000.0) <= 7
  AND a.total_orders <= 0
"""

DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS INTEGER)"

ENRICH_REVIEWS_SQL = f"""
WITH {CURRENT}
SELECT c.review_id, upper(trim(c.product_id)) AS product_id, c.reviewer_id, c.ts, c.rating, a.country AS reviewer_country,
       {DAYS.format(a="a.created_at", b="c.ts")} AS account_age_days, p.name AS product_name,
       coalesce(nullif(trim(p.category), ''), 'UNKNOWN') AS category, p.brand, coalesce(c.seller_id, p.seller_id) AS seller_id,
       {DAYS.format(a="p.launched_at", b="c.ts")} AS product_age_days
FROM cur c LEFT JOIN reviewers a USING (reviewer_id)
LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
"""

BLOCKLIST_MATCHES_SQL = f"""
WITH {CURRENT}, b AS (
  SELECT CASE WHEN upper(trim(entity_type)) IN ('IP', 'IP_ADDRESS') THEN 'IP'
              WHEN upper(trim(entity_type)) IN ('ACCOUNT', 'REVIEWER_ID') THEN 'ACCOUNT'
              WHEN upper(trim(entity_type)) = 'DOMAIN' THEN 'DOMAIN' END AS entity_type,
         lower(trim(value)) AS value, upper(trim(severity)) AS sev, lower(trim(reason)) AS reason, expires_at
  FROM blocklist WHERE active IS DISTINCT FROM false
), links AS (
  SELECT review_id, ts, regexp_replace(l, '[.,!?)]+$', '') AS link
  FROM (SELECT review_id, ts, unnest(regexp_extract_all(coalesce(text, ''), '(?i)(?:https?://|www\\.)\\S+')) AS l FROM cur)
), keys AS (
  SELECT review_id, ts, 'IP' AS entity_type, lower(trim(ip)) AS value FROM cur WHERE ip IS NOT NULL AND trim(ip) <> ''
  UNION ALL SELECT review_id, ts, 'ACCOUNT', lower(trim(reviewer_id)) FROM cur
  UNION ALL SELECT DISTINCT review_id, ts, 'DOMAIN', regexp_replace(lower(regexp_extract(link, '^(?:[hH][tT][tT][pP][sS]?://)?([^/?#:\\s]+)', 1)), '^www\\.', '')
  FROM links
), m AS (
  SELECT k.review_id, k.entity_type, k.value, b.sev, b.reason FROM keys k JOIN b USING (entity_type, value)
  WHERE k.value <> '' AND (b.expires_at IS NULL OR b.expires_at > k.ts)
)
SELECT review_id, entity_type, value,
       CASE max(CASE sev WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END)
            WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS severity,
       max(CASE WHEN entity_type = 'ACCOUNT' AND reason = 'fraudulent account' THEN 0.95 END) AS score
FROM m GROUP BY 1, 2, 3
"""

UPSERT_REVIEWS_SQL = """
SELECT review_id,
  arg_max(product_id, ingested_at) FILTER (WHERE product_id IS NOT NULL) AS product_id,
  arg_max(reviewer_id, ingested_at) FILTER (WHERE reviewer_id IS NOT NULL) AS reviewer_id,
  arg_max(rating, ingested_at) FILTER (WHERE rating IS NOT NULL) AS rating,
  arg_max(title, ingested_at) FILTER (WHERE title IS NOT NULL) AS title,
  arg_max(text, ingested_at) FILTER (WHERE text IS NOT NULL) AS text,
  arg_max(ts, ingested_at) FILTER (WHERE ts IS NOT NULL) AS ts,
  arg_max(ip, ingested_at) FILTER (WHERE ip IS NOT NULL) AS ip,
  max(ingested_at) AS updated_at
FROM reviews GROUP BY review_id
"""

INSERT_NEW_REVIEWS_SQL = """
SELECT review_id, product_id, reviewer_id, rating, text, ts, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS k FROM reviews
) WHERE k = 1
"""

MERGE_FLAGS_SQL = f"""
WITH {DECISIONS}, fl AS (
  SELECT review_id, coalesce(category, 'other') AS category, ts FROM dn WHERE lower(trim(action)) = 'flag'
), st AS (
  SELECT review_id, arg_max(status_n, (ts, event_id)) AS s FROM dn
  WHERE status_n IN ('flagged', 'needs_investigation', 'abusive', 'legitimate', 'removed') GROUP BY 1
)
SELECT fl.review_id, fl.category, min(fl.ts) AS first_flagged_at, max(fl.ts) AS last_flagged_at, count(*) AS score,
       CASE WHEN any_value(st.s) IN ('abusive', 'legitimate', 'removed') THEN any_value(st.s) ELSE 'flagged' END AS status
FROM fl LEFT JOIN st USING (review_id) GROUP BY 1, 2
"""

MERGE_COUNTERS_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS k FROM reviews) WHERE k = 1 AND ts IS NOT NULL
)
SELECT upper(trim(product_id)) AS product_id, date_trunc('hour', ts) AS window_start, count(*) AS review_count,
       list_sort(list(review_id)) AS review_ids, max(ts) AS last_ts
FROM f GROUP BY 1, 2
"""

REVIEWER_HISTORY_SQL = f"""
WITH {CURRENT}, {DECISIONS}, ev AS (
  SELECT c.reviewer_id, dn.ts, dn.event_id, lower(trim(dn.action)) AS action FROM dn JOIN cur c USING (review_id)
), walk AS (
  SELECT *, sum(CASE WHEN action = 'flag' THEN 1 WHEN action = 'mark_legitimate' THEN -1 ELSE 0 END)
              OVER (PARTITION BY reviewer_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ev
), w AS (
  -- A counter that never goes below zero ends at the plain sum minus its lowest dip under zero.
  SELECT reviewer_id, count(*) AS n, count(*) FILTER (WHERE action = 'confirm_abuse') AS abusive,
         max(ts) FILTER (WHERE action = 'flag') AS last_flagged_at, max(ts) FILTER (WHERE action = 'confirm_abuse') AS last_abusive_at,
         arg_max(run, (ts, event_id)) - least(0, min(run)) AS final
  FROM walk GROUP BY 1
), r AS (SELECT reviewer_id, count(*) AS n, max(ts) AS last_submitted_at FROM cur GROUP BY 1)
SELECT r.reviewer_id, r.n + coalesce(w.n, 0) AS submitted, coalesce(w.final, 0) AS flagged, coalesce(w.abusive, 0) AS abusive,
       r.last_submitted_at, w.last_flagged_at, w.last_abusive_at
FROM r LEFT JOIN w USING (reviewer_id)
"""

BUILD_CASES_SQL = f"""
WITH {DECISIONS}
SELECT review_id,
  coalesce(arg_max(status_n, (ts, event_id)) FILTER (WHERE status_n IN ('flagged', 'needs_investigation', 'abusive', 'legitimate', 'removed')), 'new') AS status,
  'Medium' AS severity,
  arg_max(actor, (ts, event_id)) FILTER (WHERE actor <> 'system') AS assignee,
  coalesce(list(note ORDER BY ts, event_id) FILTER (WHERE note IS NOT NULL), []) AS notes,
  coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS tags,
  min(ts) AS opened_at, max(ts) AS updated_at
FROM dn GROUP BY review_id
"""

FLAG_DETAILS_SQL = f"""
WITH {CURRENT}, c AS (
  SELECT review_id, upper(trim(product_id)) AS product_id, reviewer_id, rating, ts FROM cur
), rf AS (
  SELECT d.review_id, min(d.ts) AS flagged_at FROM decisions d JOIN c USING (review_id)
  WHERE lower(trim(d.action)) = 'flag' GROUP BY 1
), pf AS (
  SELECT c.product_id, min(rf.flagged_at) AS flagged_at FROM rf JOIN c USING (review_id) GROUP BY 1
), x AS (
  SELECT 'review' AS flag_kind, rf.review_id AS entity_id, rf.review_id, rf.flagged_at FROM rf
  UNION ALL
  SELECT 'product', pf.product_id, c.review_id, pf.flagged_at FROM pf JOIN c USING (product_id) WHERE c.ts >= pf.flagged_at
)
SELECT x.flag_kind, x.entity_id, x.review_id, x.flagged_at, c.product_id, p.name AS product_name, c.reviewer_id,
       a.name AS reviewer_name, c.rating, c.ts
FROM x JOIN c USING (review_id)
LEFT JOIN products p ON upper(trim(p.product_id)) = c.product_id
LEFT JOIN reviewers a ON a.reviewer_id = c.reviewer_id
"""

REVIEW_EVIDENCE_SQL = f"""
WITH {CURRENT}, c AS (
  SELECT review_id, reviewer_id, upper(trim(product_id)) AS product_id, rating, ts, coalesce(text, '') AS text, ip FROM cur
), ra AS (
  SELECT reviewer_id, coalesce(list_sort(list(DISTINCT ip) FILTER (WHERE ip IS NOT NULL AND ip <> '')), []) AS author_ips,
         count(*) AS n, avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS author_mean_rating
  FROM c GROUP BY 1
), pa AS (
  SELECT product_id, avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS product_mean_rating FROM c GROUP BY 1
), ord AS (
  SELECT a.review_id, b.text, row_number() OVER (PARTITION BY a.review_id ORDER BY b.ts DESC NULLS LAST, b.review_id DESC) AS k
  FROM c a JOIN c b ON a.reviewer_id = b.reviewer_id AND a.review_id <> b.review_id
), sn AS (
  SELECT review_id, list(substr(text, 1, 50) ORDER BY k) AS snippets FROM ord WHERE k <= 3 GROUP BY 1
)
SELECT c.review_id, ra.author_ips, ra.n - 1 AS other_reviews, coalesce(sn.snippets, []) AS snippets,
       ra.author_mean_rating, pa.product_mean_rating
FROM c JOIN ra USING (reviewer_id) JOIN pa USING (product_id) LEFT JOIN sn USING (review_id)
"""

PROPAGATE_FLAGS_SQL = f"""
WITH {CURRENT}, fl AS (
  SELECT DISTINCT d.event_id, d.review_id, d.ts FROM decisions d JOIN cur c USING (review_id) WHERE lower(trim(d.action)) = 'flag'
), per AS (
  SELECT c.reviewer_id, count(DISTINCT fl.review_id) AS flag_count, min(fl.ts) AS first_flagged_at, max(fl.ts) AS last_flagged_at
  FROM fl JOIN cur c USING (review_id) GROUP BY 1
)
SELECT c.review_id, c.reviewer_id, c.review_id IN (SELECT review_id FROM fl) AS own_flag, per.flag_count,
       per.first_flagged_at, per.last_flagged_at
FROM cur c JOIN per USING (reviewer_id)
"""

FLAG_SUMMARY_SQL = f"""
WITH {FLAGS}, {DECISIONS}, st AS (
  SELECT review_id, arg_max(status_n, (ts, event_id)) FILTER (
    WHERE status_n IN ('flagged', 'needs_investigation', 'abusive', 'legitimate', 'removed')) AS s
  FROM dn GROUP BY 1
), f AS (
  SELECT fl.*, coalesce(st.s, 'new') AS status FROM fl LEFT JOIN st USING (review_id)
  WHERE fl.flagged_at <= TIMESTAMP '2024-05-31 00:00:00'
), g AS (
  SELECT 'total' AS dimension, 'all' AS value, * EXCLUDE (dimension, value) FROM (SELECT NULL AS dimension, NULL AS value, review_id, flagged_at FROM f)
  UNION ALL SELECT 'status', status, review_id, flagged_at FROM f
  UNION ALL SELECT 'category', category, review_id, flagged_at FROM f
)
SELECT dimension, value, count(*) AS flags, count(DISTINCT review_id) AS reviews,
       count(*) FILTER (WHERE flagged_at >= TIMESTAMP '2024-05-30 00:00:00') AS recent
FROM g GROUP BY 1, 2
"""

INCREMENTAL_EXTRACT_SQL = """
WITH n AS (SELECT * FROM reviews WHERE ingested_at > TIMESTAMP '2024-05-01 00:00:00')
SELECT review_id, product_id, reviewer_id, rating, text, ts, ingested_at,
       coalesce((SELECT max(ingested_at) FROM n), TIMESTAMP '2024-05-01 00:00:00') AS new_mark
FROM n
"""

# The condition rules of the rule table, spelled out: RL023 velocity_new_accounts (HIGH), RL024 identical_content (MEDIUM),
# RL025 low_rating_new_product (MEDIUM).
APPLY_CONDITIONS_SQL = f"""
WITH {CURRENT}, c AS (
  SELECT c.review_id, upper(trim(c.product_id)) AS product_id, c.reviewer_id, c.rating, c.text, c.ts, a.created_at, p.launched_at
  FROM cur c LEFT JOIN reviewers a USING (reviewer_id) LEFT JOIN products p ON upper(trim(p.product_id)) = upper(trim(c.product_id))
  WHERE c.ts IS NOT NULL
), v AS (
  SELECT x.review_id, count(*) AS n FROM c x JOIN c y ON x.product_id = y.product_id AND y.ts BETWEEN x.ts - INTERVAL 1 HOUR AND x.ts
  GROUP BY 1
), d AS (SELECT text, count(DISTINCT product_id) AS k FROM c WHERE text IS NOT NULL GROUP BY 1),
m AS (
  SELECT c.review_id,
    list_filter([
      CASE WHEN c.ts - c.created_at < INTERVAL 7 DAY AND v.n > 10 THEN 'velocity_new_accounts' END,
      CASE WHEN d.k >= 3 THEN 'identical_content' END,
      CASE WHEN c.ts - c.created_at < INTERVAL 14 DAY AND c.ts - c.launched_at < INTERVAL 30 DAY AND c.rating <= 2 THEN 'low_rating_new_product' END
    ], lambda x: x IS NOT NULL) AS matched_rules
  FROM c JOIN v USING (review_id) LEFT JOIN d USING (text)
)
SELECT review_id, matched_rules, CASE WHEN list_contains(matched_rules, 'velocity_new_accounts') THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM m WHERE len(matched_rules) > 0
"""

WRITE_JSON_ARCHIVE_SQL = """
SELECT topic, shard, msg_offset, msg_key, payload, received_at, CAST(received_at AS DATE) AS dt, CAST(hour(received_at) AS INTEGER) AS hour
FROM raw_messages
"""

LAKE_BACKFILL_SQL = f"""
WITH {CURRENT}
SELECT review_id, product_id, reviewer_id, rating, title, text, ts, ingested_at,
       coalesce(nullif(upper(trim(marketplace)), ''), 'UNKNOWN') AS marketplace,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day
FROM cur
"""
