"""SQL stating the results of the streamed reports and stream jobs: each equals its
batch counterpart over every row of the source table."""

from staybase.operators.insights_sql import round2

STREAM_LISTING_REVIEW_STATS = f"""
WITH r AS (SELECT DISTINCT * FROM review)
SELECT listing_id, COUNT(*) AS review_count,
       CAST({round2('SUM(rating)', 'COUNT(rating)')} AS DECIMAL(12,2)) AS avg_rating
FROM r GROUP BY listing_id
"""

STREAM_CITY_DAILY_BOOKINGS = """
WITH b AS (SELECT DISTINCT * FROM booking)
SELECT p.city, CAST(b.booking_date AS DATE) AS day, COUNT(DISTINCT b.booking_id) AS bookings,
       COUNT(DISTINCT CASE WHEN b.booking_status = 'Confirmed' THEN b.booking_id END) AS confirmed
FROM b JOIN listing l ON l.listing_id = b.listing_id JOIN property p ON p.property_id = l.property_id
GROUP BY 1, 2
"""

STREAM_LISTINGS_BOOKED = """
SELECT l.listing_id,
       CASE WHEN l.listing_id IN (SELECT listing_id FROM booking WHERE booking_status = 'Confirmed')
            THEN 'Booked' ELSE l.availability_status END AS availability_status
FROM listing l
"""

BOOKING_STREAM_INGEST = "SELECT * FROM booking"

STREAM_BOOKING_BURSTS = """
WITH b AS (SELECT DISTINCT * FROM booking WHERE guest_id IS NOT NULL),
     gaps AS (SELECT *, booking_date - LAG(booking_date) OVER (PARTITION BY guest_id ORDER BY booking_date) AS gap FROM b),
     runs AS (SELECT *, COUNT(CASE WHEN gap > INTERVAL 24 HOURS THEN 1 END)
                          OVER (PARTITION BY guest_id ORDER BY booking_date) AS run FROM gaps)
SELECT guest_id, MIN(booking_date), MAX(booking_date), COUNT(*), COUNT(DISTINCT listing_id), SUM(total_amount)
FROM runs GROUP BY guest_id, run HAVING COUNT(*) >= 3
"""
