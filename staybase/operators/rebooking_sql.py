"""SQL stating which listings are offered for lost stays, by comparing each with all listings of its city."""

REBOOKING_OFFERS = """
WITH b AS (SELECT DISTINCT * FROM booking WHERE check_out_date > check_in_date),
     h AS (SELECT DISTINCT l.listing_id, l.availability_status, l.price_per_night, l.max_guests, p.city, u.status
           FROM listing l JOIN property p USING (property_id) LEFT JOIN users u ON u.user_id = p.host_id),
     lost AS (SELECT b.*, h.city FROM b JOIN h USING (listing_id)
              WHERE guest_id IS NOT NULL AND check_in_date > DATE '2026-07-01'
                AND (booking_status = 'Confirmed' AND h.status IN ('Suspended', 'Deactivated')
                     OR booking_status = 'Cancelled' AND EXISTS (SELECT 1 FROM cancellation c
                        WHERE c.booking_id = b.booking_id AND c.cancelled_by <> b.guest_id)))
SELECT s.booking_id, ROW_NUMBER() OVER (PARTITION BY s.booking_id ORDER BY h.price_per_night, h.listing_id) AS rank,
       s.guest_id, h.listing_id AS offered_listing_id,
       CAST(h.price_per_night * (s.check_out_date - s.check_in_date) AS DECIMAL(20,2)) AS stay_price
FROM lost s JOIN h ON h.city = s.city AND h.listing_id <> s.listing_id
WHERE h.availability_status = 'Available' AND h.status = 'Active' AND h.price_per_night > 0 AND h.max_guests >= s.no_of_guests
  AND NOT EXISTS (SELECT 1 FROM b t WHERE t.listing_id = h.listing_id AND t.booking_status IN ('Confirmed', 'Pending')
                  AND t.check_in_date < s.check_out_date AND t.check_out_date > s.check_in_date)
QUALIFY rank <= 5
"""
