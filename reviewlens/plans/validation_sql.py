"""Brute-force SQL statements of the validation jobs, used by the tests to check the Spark plans.

White space is Unicode white space: ASCII spaces and controls, the separator
categories and U+0085, as the jobs' ``(?U)\\s`` does.
"""

WS = r"[\s\p{Z}\x{85}\x{0B}]"


def wtrim(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def blank(col: str) -> str:
    return f"({col} IS NULL OR {wtrim(col)} = '')"


CHECKS = f"""
list_filter([
  CASE WHEN {blank('review_id')} THEN 'missing_review_id' END,
  CASE WHEN {blank('product_id')} THEN 'missing_product_id' END,
  CASE WHEN {blank('reviewer_id')} THEN 'missing_reviewer_id' END,
  CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'invalid_rating' END,
  CASE WHEN ts IS NULL THEN 'missing_ts' END,
  CASE WHEN {blank('text')} THEN 'empty_text' END,
  CASE WHEN length(text) > 5000 THEN 'text_too_long' END
], lambda x: x IS NOT NULL)"""

VALIDATE_REVIEWS_SQL = f"""
SELECT review_id, ingested_at, len(e) = 0 AS is_valid, e AS errors, e[1] AS first_error
FROM (SELECT review_id, ingested_at, {CHECKS} AS e FROM reviews)
"""

SPLIT_DEAD_LETTERS_SQL = f"""
SELECT review_id, ingested_at, CASE WHEN len(e) = 0 THEN 'valid' ELSE 'dead_letter' END AS route,
       e[1] AS error_type, CASE WHEN len(e) > 0 THEN array_to_string(e, ', ') END AS details
FROM (SELECT review_id, ingested_at, {CHECKS} AS e FROM reviews)
"""

VALIDATE_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reports), e AS (
  SELECT report_id, comment, list_filter([
    CASE WHEN review_id IS NULL OR review_id = '' THEN 'review_id_missing' END,
    CASE WHEN review_id IS NOT NULL AND review_id <> '' AND NOT regexp_full_match(review_id, '[A-Za-z0-9_-]+') THEN 'review_id_format' END,
    CASE WHEN reason IS NULL OR reason = '' THEN 'reason_missing' END,
    CASE WHEN reason IS NOT NULL AND reason <> '' AND reason NOT IN ('spam', 'offensive', 'fake', 'irrelevant', 'other') THEN 'reason_invalid' END,
    CASE WHEN length(comment) > 500 THEN 'comment_too_long' END
  ], lambda x: x IS NOT NULL) AS errors FROM r
)
SELECT report_id, len(errors) = 0 AS is_valid, errors, replace(replace(comment, '<', '&lt;'), '>', '&gt;') AS comment_clean,
       CASE WHEN len(errors) = 0 THEN 'NEW' END AS status, CASE WHEN len(errors) = 0 THEN 'LOW' END AS priority
FROM e
"""

SPLIT_ENTITIES_SQL = """
WITH r AS (SELECT *, upper(trim(product_id)) AS pid FROM reviews)
SELECT 'product' AS entity, pid AS entity_id,
       arg_max(seller_id, (ingested_at, review_id)) FILTER (WHERE seller_id IS NOT NULL) AS parent_id, max(ingested_at) AS last_seen
FROM r GROUP BY pid
UNION ALL
SELECT 'seller', seller_id, NULL, max(ingested_at) FROM r WHERE seller_id IS NOT NULL GROUP BY seller_id
UNION ALL
SELECT 'reviewer', reviewer_id, NULL, max(ingested_at) FROM r GROUP BY reviewer_id
UNION ALL
SELECT 'order', order_id, arg_max(reviewer_id, (ingested_at, review_id)), max(ingested_at) FROM r WHERE order_id IS NOT NULL GROUP BY order_id
"""

CLEANSE_REVIEWS_SQL = f"""
WITH t AS (
  SELECT *,
    nullif({wtrim('review_id')}, '') AS rid, upper(nullif({wtrim('product_id')}, '')) AS pid,
    nullif({wtrim('reviewer_id')}, '') AS uid, nullif({wtrim('text')}, '') AS txt
  FROM reviews
)
SELECT coalesce(rid, sha256(concat_ws('|', pid, uid, txt))) AS review_id, pid AS product_id, uid AS reviewer_id,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating, nullif({wtrim('title')}, '') AS title, txt AS text, ts,
       coalesce(verified, false) AS verified, coalesce(helpful_votes, 0) AS helpful_votes, coalesce(total_votes, 0) AS total_votes,
       nullif({wtrim('ip')}, '') AS ip, nullif({wtrim('device_id')}, '') AS device_id,
       coalesce(upper(nullif({wtrim('marketplace')}, '')), 'UNKNOWN') AS marketplace,
       coalesce(image_urls, []) AS image_urls, ingested_at, 'raw' AS status, false AS is_flagged
FROM t
"""

VALIDATE_BUNDLES_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS k FROM reviews) WHERE k = 1
), line1 AS (SELECT DISTINCT order_id, reviewer_id, purchased_at FROM purchases WHERE line_no = 1),
b AS (
  SELECT c.review_id, c.product_id, c.reviewer_id, c.text, c.rating, c.ts, c.order_id, l.reviewer_id AS order_reviewer
  FROM cur c LEFT JOIN line1 l ON l.order_id = c.order_id
)
SELECT review_id, len(e) = 0 AS is_valid, e AS errors FROM (
  SELECT review_id, list_filter([
    CASE WHEN {blank('review_id')} THEN 'review_id_missing' END,
    CASE WHEN {blank('product_id')} THEN 'product_id_missing' END,
    CASE WHEN {blank('reviewer_id')} THEN 'reviewer_id_missing' END,
    CASE WHEN {blank('text')} THEN 'content_missing' END,
    CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating_invalid' END,
    CASE WHEN ts IS NULL THEN 'review_date_missing' END,
    CASE WHEN order_id IS NOT NULL AND order_reviewer IS NULL THEN 'order_reviewer_missing' END
  ], lambda x: x IS NOT NULL) AS e FROM b
)
"""
