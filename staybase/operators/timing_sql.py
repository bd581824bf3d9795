"""SQL stating how long bookings last, with each day's counts looked up on their own."""

CANCELLATION_TIMING = """
WITH c AS (SELECT booking_id, MIN(CAST(cancellation_date AS DATE)) AS gone FROM cancellation GROUP BY 1),
     b AS (SELECT DISTINCT * FROM booking),
     w AS (SELECT CAST(booking_date AS DATE) AS made, LEAST(check_in_date, DATE '2026-07-01') AS until, gone
           FROM b LEFT JOIN c USING (booking_id)
           WHERE booking_status IS DISTINCT FROM 'Cancelled' OR gone IS NOT NULL),
     d AS (SELECT GREATEST(LEAST(until, COALESCE(gone, until)) - made, 0) AS day, COALESCE(gone <= until, FALSE) AS cancelled FROM w),
     k AS (SELECT x.day, (SELECT COUNT(*) FROM d WHERE d.day >= x.day) AS at_risk, COUNT(*) AS cancelled
           FROM d x WHERE x.cancelled GROUP BY x.day)
SELECT day, at_risk, cancelled,
       (SELECT PRODUCT(1 - e.cancelled / e.at_risk) FROM k e WHERE e.day <= k.day) AS still_booked
FROM k
"""
