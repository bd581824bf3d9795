"""SQL stating the wide booking table, one look-up per column."""

BOOKING_MART = """
WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT * FROM review), c AS (SELECT DISTINCT * FROM cancellation),
     u AS (SELECT DISTINCT user_id, full_name FROM users), l AS (SELECT DISTINCT listing_id, property_id FROM listing),
     o AS (SELECT DISTINCT property_id, host_id, city, country FROM property),
     pay AS (SELECT booking_id, SUM(amount) FILTER (payment_status = 'Completed') AS paid,
                    SUM(amount) FILTER (payment_status = 'Refunded') AS refunded FROM p GROUP BY 1),
     rev AS (SELECT booking_id, COUNT(*) AS n, COUNT(rating) AS rated, SUM(rating) AS stars FROM r GROUP BY 1),
     can AS (SELECT booking_id, COUNT(*) AS n FROM c GROUP BY 1)
SELECT b.*, g.full_name AS guest_name, l.property_id, o.host_id, h.full_name AS host_name, o.city, o.country,
       COALESCE(paid, 0.00) AS paid, COALESCE(refunded, 0.00) AS refunded, COALESCE(rev.n, 0) AS review_count,
       CAST((200 * stars + rated) // (2 * rated) AS DECIMAL(20,0)) * 0.01 AS avg_rating, COALESCE(can.n, 0) AS cancellations
FROM (SELECT DISTINCT booking_id, guest_id, listing_id, check_in_date, check_out_date, booking_date,
                      booking_status, total_amount FROM booking) b
LEFT JOIN u g ON g.user_id = b.guest_id LEFT JOIN l USING (listing_id) LEFT JOIN o ON o.property_id = l.property_id
LEFT JOIN u h ON h.user_id = o.host_id LEFT JOIN pay USING (booking_id) LEFT JOIN rev USING (booking_id)
LEFT JOIN can USING (booking_id)
"""
