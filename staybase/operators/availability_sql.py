"""SQL stating how many listings are free on each coming weekend."""

WEEKEND_AVAILABILITY = """
WITH w AS (SELECT CAST(d AS DATE) AS arrive FROM generate_series(DATE '2026-07-03', DATE '2026-09-25', INTERVAL 7 DAYS) s(d)),
     o AS (SELECT l.listing_id, l.price_per_night, p.city, w.arrive,
                  NOT EXISTS (SELECT 1 FROM booking b WHERE b.listing_id = l.listing_id AND b.booking_status IN ('Confirmed', 'Pending')
                              AND b.check_in_date < b.check_out_date
                              AND b.check_in_date < w.arrive + 2 AND b.check_out_date > w.arrive) AS free
           FROM listing l JOIN property p USING (property_id), w WHERE l.availability_status = 'Available')
SELECT city, arrive, COUNT(*), COUNT(*) FILTER (free), MIN(price_per_night) FILTER (free) FROM o GROUP BY ALL
"""
