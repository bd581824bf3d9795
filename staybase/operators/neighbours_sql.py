"""SQL stating the results of ``neighbours``, by comparing every two listings."""

SIMILAR_LISTINGS = """
WITH v AS (SELECT DISTINCT listing_id, guest_id FROM booking
           WHERE booking_status IN ('Confirmed', 'Completed') AND guest_id IS NOT NULL
             AND listing_id IN (SELECT listing_id FROM listing)),
     s AS (SELECT a.listing_id, b.listing_id AS other, COUNT(*) AS shared
           FROM v a JOIN v b ON a.guest_id = b.guest_id AND a.listing_id <> b.listing_id
           GROUP BY ALL HAVING COUNT(*) >= 2),
     n AS (SELECT listing_id, COUNT(*) AS guests FROM v GROUP BY listing_id),
     r AS (SELECT s.*, CAST(shared AS DOUBLE) / (a.guests + b.guests - shared) AS similarity
           FROM s JOIN n a ON a.listing_id = s.listing_id JOIN n b ON b.listing_id = s.other)
SELECT listing_id, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY similarity DESC, other) AS rank,
       other AS similar_listing_id, shared AS shared_guests, similarity
FROM r QUALIFY rank <= 5
"""

NEARBY_PRICE_COMPARISON = """
WITH a AS (SELECT listing_id, property_id, price_per_night AS price,
                  RADIANS(CAST(latitude AS DOUBLE)) AS lat, RADIANS(CAST(longitude AS DOUBLE)) AS lon
           FROM listing JOIN property USING (property_id)
           WHERE availability_status = 'Available' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
     near AS (SELECT a.listing_id, b.price FROM a JOIN a b ON a.property_id <> b.property_id
              AND 2 * 6371 * ASIN(SQRT(LEAST(1, POW(SIN((a.lat - b.lat) / 2), 2)
                  + COS(a.lat) * COS(b.lat) * POW(SIN((a.lon - b.lon) / 2), 2)))) <= 100),
     n AS (SELECT listing_id, COUNT(*) AS c, COUNT(price) AS priced, CAST(SUM(price) * 100 AS BIGINT) AS cents
           FROM near GROUP BY listing_id)
SELECT a.listing_id, a.price AS price_per_night, COALESCE(c, 0) AS nearby_listings,
       CAST((2 * cents + priced) // (2 * priced) AS DECIMAL(20,0)) * 0.01 AS nearby_avg_price
FROM a LEFT JOIN n USING (listing_id)
"""
