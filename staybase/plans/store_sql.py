"""SQL stating the results of the jobs of ``plans`` whose result plain SQL states."""

TYPED_LOAD = "SELECT * FROM booking"

BOOKING_DEDUP_SNAPSHOT = "SELECT DISTINCT * FROM booking"

APPROX_TOP_LISTINGS = """
WITH c AS (SELECT listing_id, COUNT(DISTINCT booking_id) AS n FROM booking GROUP BY listing_id)
SELECT listing_id, n AS bookings_estimate FROM c
WHERE n >= 0.01 * (SELECT COUNT(DISTINCT booking_id) FROM booking)
"""

VALIDATED_APPEND = """
WITH s AS (SELECT * FROM review WHERE review_date < TIMESTAMP '2026-06-01' OR review_date IS NULL),
     b AS (SELECT * FROM review WHERE review_date >= TIMESTAMP '2026-06-01')
SELECT DISTINCT * FROM (
  SELECT 'not_null:booking_id' AS rule, CAST(review_id AS VARCHAR) AS row_key FROM b WHERE booking_id IS NULL
  UNION ALL SELECT 'not_null:guest_id', CAST(review_id AS VARCHAR) FROM b WHERE guest_id IS NULL
  UNION ALL SELECT 'not_null:listing_id', CAST(review_id AS VARCHAR) FROM b WHERE listing_id IS NULL
  UNION ALL SELECT 'not_null:rating', CAST(review_id AS VARCHAR) FROM b WHERE rating IS NULL
  UNION ALL SELECT 'range:rating', CAST(review_id AS VARCHAR) FROM b WHERE rating < 1 OR rating > 5
  UNION ALL SELECT 'primary_key:null', 'NULL' FROM b WHERE review_id IS NULL
  UNION ALL SELECT 'primary_key:repeat', CAST(review_id AS VARCHAR) FROM b
    WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'primary_key:repeat', CAST(review_id AS VARCHAR) FROM b
    WHERE review_id IN (SELECT review_id FROM s)
  UNION ALL SELECT 'foreign_key:booking_id', CAST(review_id AS VARCHAR) FROM b
    WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM booking WHERE booking_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key:guest_id', CAST(review_id AS VARCHAR) FROM b
    WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT user_id FROM guest WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key:listing_id', CAST(review_id AS VARCHAR) FROM b
    WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listing WHERE listing_id IS NOT NULL)
) x
"""

LISTING_PRICE_CHANGES = """
SELECT l.listing_id, p.price_per_night AS old_price, l.price_per_night AS new_price,
       CAST(l.price_per_night - p.price_per_night AS DECIMAL(11,2)) AS price_change
FROM listing_previous p JOIN listing l USING (listing_id)
WHERE l.price_per_night IS DISTINCT FROM p.price_per_night
"""

LISTING_VERSIONS = """
SELECT l.*, DATE '2026-04-01' AS valid_from,
       CASE WHEN NOT EXISTS (SELECT 1 FROM listing n WHERE n IS NOT DISTINCT FROM l) THEN DATE '2026-07-01' END AS valid_to
FROM (SELECT DISTINCT * FROM listing_previous) l
UNION ALL
SELECT n.*, DATE '2026-07-01', NULL
FROM (SELECT DISTINCT * FROM listing) n
WHERE NOT EXISTS (SELECT 1 FROM listing_previous l WHERE n IS NOT DISTINCT FROM l)
"""
