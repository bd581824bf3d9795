"""SQL stating which bookings each user may see, one condition a role."""

VISIBLE_BOOKINGS = """
WITH b AS (SELECT DISTINCT b.*, p.host_id
           FROM booking b LEFT JOIN listing l USING (listing_id) LEFT JOIN property p ON p.property_id = l.property_id),
     seen AS (SELECT g.user_id, b.booking_id, b.total_amount FROM b JOIN guest g ON g.user_id = b.guest_id
              UNION SELECT h.user_id, b.booking_id, b.total_amount FROM b JOIN host h ON h.user_id = b.host_id
              UNION SELECT a.user_id, b.booking_id, b.total_amount FROM b, admins a)
SELECT u.user_id, COUNT(s.booking_id), CAST(COALESCE(SUM(s.total_amount), 0) AS DECIMAL(20,2))
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN seen s USING (user_id) GROUP BY 1
"""
