"""SQL stating the results of the change jobs in ``changes``, over the stored tables."""

_DOOMED = """
WITH du AS (SELECT user_id FROM users WHERE status = 'Deactivated'),
     dg AS (SELECT user_id FROM guest WHERE user_id IN (SELECT user_id FROM du)),
     dh AS (SELECT user_id FROM host WHERE user_id IN (SELECT user_id FROM du)),
     da AS (SELECT user_id FROM admins WHERE user_id IN (SELECT user_id FROM du)),
     dp AS (SELECT property_id FROM property WHERE host_id IN (SELECT user_id FROM dh)),
     dl AS (SELECT listing_id FROM listing WHERE property_id IN (SELECT property_id FROM dp)),
     dla AS (SELECT listing_id, amenity_id FROM listing_amenity WHERE listing_id IN (SELECT listing_id FROM dl))
"""

MARK_LISTINGS_BOOKED = """
SELECT l.listing_id,
       CASE WHEN l.listing_id IN (SELECT listing_id FROM booking WHERE booking_status = 'Confirmed'
                                  AND booking_date >= TIMESTAMP '2026-06-01')
            THEN 'Booked' ELSE l.availability_status END AS availability_status
FROM listing l
"""

RELEASE_BOOKED_LISTINGS = """
SELECT l.listing_id,
       CASE WHEN l.availability_status = 'Booked' AND NOT EXISTS (
              SELECT 1 FROM booking b WHERE b.listing_id = l.listing_id AND b.booking_status = 'Confirmed'
              AND b.check_out_date > DATE '2026-07-01')
            THEN 'Available' ELSE l.availability_status END AS availability_status
FROM listing l
"""

PERSONAL_DATA_ERASURE = """
SELECT * FROM users WHERE status IS DISTINCT FROM 'Deactivated'
UNION ALL
SELECT user_id, 'Erased user', 'erased-' || user_id || '@example.invalid', NULL, 'erased', NULL, created_at, status
FROM users WHERE status = 'Deactivated'
"""

DELETE_PREVIEW = (
    _DOOMED
    + """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key FROM du
  UNION ALL SELECT 'guest', CAST(user_id AS VARCHAR) FROM dg
  UNION ALL SELECT 'host', CAST(user_id AS VARCHAR) FROM dh
  UNION ALL SELECT 'admins', CAST(user_id AS VARCHAR) FROM da
  UNION ALL SELECT 'property', CAST(property_id AS VARCHAR) FROM dp
  UNION ALL SELECT 'listing', CAST(listing_id AS VARCHAR) FROM dl
  UNION ALL SELECT 'listing_amenity', COALESCE(CAST(listing_id AS VARCHAR), 'NULL') || '|'
                   || COALESCE(CAST(amenity_id AS VARCHAR), 'NULL') FROM dla
) x
"""
)

DELETE_BLOCKERS = (
    _DOOMED
    + """
SELECT DISTINCT * FROM (
  SELECT 'booking' AS table_name, 'guest_id' AS column_name, CAST(booking_id AS VARCHAR) AS row_key
    FROM booking WHERE guest_id IN (SELECT user_id FROM dg)
  UNION ALL SELECT 'booking', 'listing_id', CAST(booking_id AS VARCHAR)
    FROM booking WHERE listing_id IN (SELECT listing_id FROM dl)
  UNION ALL SELECT 'booking', 'admin_id', CAST(booking_id AS VARCHAR)
    FROM booking WHERE admin_id IN (SELECT user_id FROM da)
  UNION ALL SELECT 'review', 'guest_id', CAST(review_id AS VARCHAR)
    FROM review WHERE guest_id IN (SELECT user_id FROM dg)
  UNION ALL SELECT 'review', 'listing_id', CAST(review_id AS VARCHAR)
    FROM review WHERE listing_id IN (SELECT listing_id FROM dl)
  UNION ALL SELECT 'cancellation', 'cancelled_by', CAST(cancellation_id AS VARCHAR)
    FROM cancellation WHERE cancelled_by IN (SELECT user_id FROM du)
) x
"""
)

HOST_OFFBOARDING = """
WITH req AS (SELECT DISTINCT h.user_id FROM host h JOIN users u ON u.user_id = h.user_id
             WHERE u.status = 'Deactivated'),
     ls AS (SELECT l.listing_id, p.host_id AS uid FROM property p JOIN listing l ON l.property_id = p.property_id
            WHERE p.host_id IN (SELECT user_id FROM req)),
     bl AS (
       SELECT r.user_id AS uid, 'booking' AS t, b.booking_id AS k FROM req r
         JOIN booking b ON b.guest_id = r.user_id OR b.admin_id = r.user_id
       UNION SELECT ls.uid, 'booking', b.booking_id FROM ls JOIN booking b ON b.listing_id = ls.listing_id
       UNION SELECT r.user_id, 'review', v.review_id FROM req r JOIN review v ON v.guest_id = r.user_id
       UNION SELECT ls.uid, 'review', v.review_id FROM ls JOIN review v ON v.listing_id = ls.listing_id
       UNION SELECT r.user_id, 'cancellation', c.cancellation_id FROM req r
         JOIN cancellation c ON c.cancelled_by = r.user_id)
SELECT r.user_id, COUNT(bl.k) AS blockers, COUNT(bl.k) = 0 AS deleted
FROM req r LEFT JOIN bl ON bl.uid = r.user_id
GROUP BY r.user_id
"""
