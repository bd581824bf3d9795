"""SQL stating the results of the further reports in ``insights`` and ``stays``.

Plain join-then-group statements over the stored tables, each stating what
the DataFrame function of the same name returns; the test suite runs them in
DuckDB and compares.
"""

_D = """
WITH b AS (SELECT DISTINCT * FROM booking),
     r AS (SELECT DISTINCT * FROM review),
     pay AS (SELECT DISTINCT * FROM payment),
     eb AS (SELECT * FROM b WHERE booking_status IN ('Confirmed', 'Completed'))
"""


def round2(num: str, den: str) -> str:
    """SQL for num/den rounded half away from zero to 2 places (num >= 0)."""
    n = f"CAST(ROUND(({num}) * 100) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return f"(CASE WHEN {d} > 0 THEN CAST((2 * {n} + {d}) // (2 * {d}) AS DECIMAL(38,0)) * 0.01 END)"


def _avg(s: str, n: str, t: str = "DECIMAL(12,2)") -> str:
    return f"CAST({round2(s, n)} AS {t})"


LISTING_REVIEW_STATS = (
    _D
    + f"""
SELECT l.listing_id, COUNT(r.review_id) AS review_count, COUNT(r.rating) AS rated_count,
       {_avg('SUM(r.rating)', 'COUNT(r.rating)')} AS avg_rating,
       COUNT(CASE WHEN r.rating IN (1, 2) THEN 1 END) AS low_ratings,
       MAX(r.review_date) AS last_review_date
FROM listing l LEFT JOIN r ON r.listing_id = l.listing_id
GROUP BY l.listing_id
"""
)

GUEST_BOOKING_HISTORY = (
    _D
    + """
SELECT g.user_id AS guest_id,
       COUNT(b.booking_id) AS bookings,
       COUNT(CASE WHEN b.booking_status IN ('Confirmed', 'Completed') THEN 1 END) AS earning_bookings,
       CAST(COALESCE(SUM(CASE WHEN b.booking_status IN ('Confirmed', 'Completed')
                              THEN b.check_out_date - b.check_in_date END), 0) AS BIGINT) AS nights,
       CAST(COALESCE(SUM(CASE WHEN b.booking_status IN ('Confirmed', 'Completed')
                              THEN b.total_amount END), 0) AS DECIMAL(20,2)) AS spend,
       COUNT(CASE WHEN b.booking_status = 'Cancelled' THEN 1 END) AS cancelled_bookings,
       (SELECT COUNT(*) FROM cancellation c WHERE c.cancelled_by = g.user_id) AS cancellations_made,
       MIN(b.booking_date) AS first_booking, MAX(b.booking_date) AS last_booking
FROM guest g LEFT JOIN b ON b.guest_id = g.user_id
GROUP BY g.user_id
"""
)

HOST_PORTFOLIO = (
    _D
    + f"""
SELECT h.user_id AS host_id,
       (SELECT COUNT(*) FROM property p WHERE p.host_id = h.user_id) AS properties,
       (SELECT COUNT(*) FROM property p JOIN listing l ON l.property_id = p.property_id
         WHERE p.host_id = h.user_id) AS listings,
       (SELECT COUNT(*) FROM property p JOIN listing l ON l.property_id = p.property_id
         WHERE p.host_id = h.user_id AND l.availability_status = 'Available') AS active_listings,
       (SELECT COUNT(*) FROM property p JOIN listing l ON l.property_id = p.property_id
         JOIN eb ON eb.listing_id = l.listing_id WHERE p.host_id = h.user_id) AS earning_bookings,
       (SELECT CAST(COALESCE(SUM(eb.total_amount), 0) AS DECIMAL(20,2)) FROM property p
         JOIN listing l ON l.property_id = p.property_id
         JOIN eb ON eb.listing_id = l.listing_id WHERE p.host_id = h.user_id) AS revenue,
       (SELECT {_avg('SUM(r.rating)', 'COUNT(r.rating)')} FROM property p
         JOIN listing l ON l.property_id = p.property_id
         JOIN r ON r.listing_id = l.listing_id WHERE p.host_id = h.user_id) AS avg_rating
FROM host h
"""
)

HOST_MONTHLY_REVENUE = (
    _D
    + """
SELECT p.host_id, CAST(date_trunc('month', eb.booking_date) AS DATE) AS month,
       COUNT(*) AS bookings, CAST(SUM(eb.total_amount) AS DECIMAL(20,2)) AS revenue
FROM eb JOIN listing l ON l.listing_id = eb.listing_id JOIN property p ON p.property_id = l.property_id
GROUP BY 1, 2
"""
)

CITY_MONTHLY_REVENUE = (
    _D
    + """
SELECT p.city, CAST(date_trunc('month', eb.check_in_date) AS DATE) AS month,
       COUNT(*) AS bookings, CAST(SUM(eb.check_out_date - eb.check_in_date) AS BIGINT) AS nights,
       CAST(SUM(eb.total_amount) AS DECIMAL(20,2)) AS revenue
FROM eb JOIN listing l ON l.listing_id = eb.listing_id JOIN property p ON p.property_id = l.property_id
GROUP BY 1, 2
"""
)

_STAYS = """
WITH s AS (SELECT DISTINCT booking_id, listing_id, check_in_date, check_out_date FROM booking
           WHERE booking_status IN ('Confirmed', 'Completed') AND check_out_date > check_in_date)
"""

OVERLAPPING_STAYS = (
    _STAYS
    + """,
pairs AS (SELECT a.listing_id, COUNT(*) AS overlapping_pairs FROM s a JOIN s b
          ON a.listing_id = b.listing_id AND a.booking_id < b.booking_id
          AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
          GROUP BY a.listing_id),
nights AS (SELECT listing_id, n AS night, COUNT(*) AS c FROM (
             SELECT listing_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS n
             FROM s) x GROUP BY 1, 2)
SELECT p.listing_id, p.overlapping_pairs,
       (SELECT MAX(c) FROM nights WHERE nights.listing_id = p.listing_id) AS max_concurrent
FROM pairs p
"""
)

LISTING_NIGHT_CALENDAR = (
    _STAYS
    + """
SELECT listing_id, CAST(n AS DATE) AS night, COUNT(*) AS stays FROM (
  SELECT listing_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS n FROM s) x
GROUP BY 1, 2
"""
)

MONTHLY_OCCUPANCY = (
    _STAYS
    + f"""
SELECT listing_id, month, booked_nights,
       {_avg('100 * booked_nights', 'day(last_day(month))')} AS occupancy_pct
FROM (
  SELECT listing_id, CAST(date_trunc('month', n) AS DATE) AS month, COUNT(*) AS booked_nights FROM (
    SELECT listing_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS n
    FROM s WHERE listing_id IN (SELECT listing_id FROM listing)) x
  GROUP BY 1, 2) y
"""
)

CANCELLATION_RATES = (
    _D
    + f"""
SELECT p.city, COUNT(b.booking_status) AS bookings,
       COUNT(CASE WHEN b.booking_status = 'Cancelled' THEN 1 END) AS cancelled,
       {_avg("100 * COUNT(CASE WHEN b.booking_status = 'Cancelled' THEN 1 END)", 'COUNT(b.booking_status)')}
         AS cancel_pct
FROM b JOIN listing l ON l.listing_id = b.listing_id JOIN property p ON p.property_id = l.property_id
GROUP BY p.city
"""
)

HOST_REFUND_TOTALS = (
    _D
    + """
SELECT p.host_id, COUNT(*) AS cancellations,
       COUNT(CASE WHEN c.cancelled_by = p.host_id THEN 1 END) AS by_host,
       COUNT(CASE WHEN c.cancelled_by = b.guest_id THEN 1 END) AS by_guest,
       CAST(COALESCE(SUM(c.refund_amount), 0) AS DECIMAL(20,2)) AS refunded,
       COUNT(CASE WHEN c.refund_amount IS NULL THEN 1 END) AS null_refunds
FROM cancellation c JOIN b ON b.booking_id = c.booking_id
JOIN listing l ON l.listing_id = b.listing_id JOIN property p ON p.property_id = l.property_id
GROUP BY p.host_id
"""
)

GUEST_REVIEW_REMINDERS = (
    _D
    + """
SELECT g.user_id AS guest_id, u.full_name AS guest_name, u.email, COUNT(*) AS stays,
       MAX(b.check_out_date) AS latest_check_out
FROM b JOIN guest g ON g.user_id = b.guest_id JOIN users u ON u.user_id = g.user_id
WHERE b.booking_status = 'Completed' AND NOT EXISTS (SELECT 1 FROM review x WHERE x.booking_id = b.booking_id)
GROUP BY g.user_id, u.full_name, u.email
"""
)

RATING_HISTOGRAM = (
    _D
    + """
SELECT listing_id, rating, COUNT(*) AS reviews FROM r GROUP BY 1, 2
"""
)

CITY_PRICE_PERCENTILES = """
SELECT p.city, COUNT(*) AS listings,
       quantile_cont(CAST(l.price_per_night AS DOUBLE), 0.5) AS median_price,
       quantile_cont(CAST(l.price_per_night AS DOUBLE), 0.9) AS p90_price
FROM listing l JOIN property p ON p.property_id = l.property_id
WHERE l.availability_status = 'Available' AND l.price_per_night IS NOT NULL
GROUP BY p.city
"""

_ACTIVE_NAMES = """
WITH la AS (SELECT DISTINCT x.listing_id, x.amenity_id, a.amenity_name
            FROM listing_amenity x JOIN amenity a ON a.amenity_id = x.amenity_id
            JOIN listing l ON l.listing_id = x.listing_id
            WHERE l.availability_status = 'Available')
"""

TOP_AMENITIES_BY_CITY = (
    _ACTIVE_NAMES
    + """,
c AS (SELECT p.city, la.amenity_name, COUNT(*) AS listing_count FROM la
      JOIN listing l ON l.listing_id = la.listing_id JOIN property p ON p.property_id = l.property_id
      GROUP BY 1, 2)
SELECT city, rank, amenity_name, listing_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY listing_count DESC, amenity_name) AS INTEGER)
    AS rank FROM c) x
WHERE rank <= 3
"""
)

AMENITY_PAIRS = (
    _ACTIVE_NAMES
    + """,
n AS (SELECT DISTINCT listing_id, amenity_name FROM la)
SELECT a.amenity_name AS name_a, b.amenity_name AS name_b, COUNT(*) AS listings
FROM n a JOIN n b ON a.listing_id = b.listing_id AND a.amenity_name < b.amenity_name
GROUP BY 1, 2
"""
)

LEAD_TIME_HISTOGRAM = (
    _D
    + """
SELECT CAST(check_in_date - CAST(booking_date AS DATE) AS INTEGER) AS lead_days, COUNT(*) AS bookings,
       COUNT(CASE WHEN booking_status = 'Cancelled' THEN 1 END) AS cancelled
FROM b WHERE booking_status IS NOT NULL GROUP BY 1
"""
)

STAY_LENGTH_HISTOGRAM = (
    _D
    + """
SELECT CAST(check_out_date - check_in_date AS INTEGER) AS nights, COUNT(*) AS stays,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM eb GROUP BY 1
"""
)

REPEAT_GUESTS = (
    _D
    + f"""
SELECT host_id, COUNT(*) AS guests, COUNT(CASE WHEN n >= 2 THEN 1 END) AS repeat_guests,
       {_avg('100 * COUNT(CASE WHEN n >= 2 THEN 1 END)', 'COUNT(*)')} AS repeat_pct
FROM (SELECT p.host_id, eb.guest_id, COUNT(*) AS n FROM eb
      JOIN listing l ON l.listing_id = eb.listing_id JOIN property p ON p.property_id = l.property_id
      WHERE eb.guest_id IS NOT NULL GROUP BY 1, 2) x
GROUP BY host_id
"""
)

HOST_RATING_GAP = (
    _D
    + f"""
SELECT h.user_id AS host_id, h.host_rating, COUNT(*) AS reviews,
       {_avg('SUM(r.rating)', 'COUNT(*)')} AS review_mean,
       CAST({_avg('SUM(r.rating)', 'COUNT(*)')} - h.host_rating AS DECIMAL(13,2)) AS gap
FROM host h JOIN property p ON p.host_id = h.user_id JOIN listing l ON l.property_id = p.property_id
JOIN r ON r.listing_id = l.listing_id
WHERE h.host_rating IS NOT NULL AND r.rating IS NOT NULL
GROUP BY h.user_id, h.host_rating
"""
)

MULTI_PAYMENT_BOOKINGS = (
    _D
    + """
SELECT x.booking_id, x.completed_payments, x.completed_amount,
       (SELECT MAX(b.total_amount) FROM b WHERE b.booking_id = x.booking_id) AS total_amount
FROM (SELECT booking_id, COUNT(*) AS completed_payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS completed_amount
      FROM pay WHERE payment_status = 'Completed' GROUP BY booking_id HAVING COUNT(*) >= 2) x
"""
)

PAYMENT_RECONCILIATION = (
    _D
    + """
SELECT * FROM (
  SELECT eb.booking_id, eb.total_amount,
         CAST(COALESCE((SELECT SUM(amount) FROM pay WHERE pay.booking_id = eb.booking_id
                        AND payment_status = 'Completed'), 0) AS DECIMAL(20,2)) AS paid,
         CAST(COALESCE((SELECT SUM(amount) FROM pay WHERE pay.booking_id = eb.booking_id
                        AND payment_status = 'Refunded'), 0) AS DECIMAL(20,2)) AS refunded
  FROM eb) x
CROSS JOIN LATERAL (SELECT CAST(paid - refunded - total_amount AS DECIMAL(21,2)) AS difference) d
WHERE difference IS NULL OR difference <> 0
"""
)

AVAILABLE_LISTING_SEARCH = """
SELECT l.listing_id, p.title, l.price_per_night, l.max_guests,
       CAST(l.price_per_night * 7 AS DECIMAL(20,2)) AS stay_price
FROM listing l JOIN property p ON p.property_id = l.property_id
WHERE l.availability_status = 'Available' AND p.city = 'Port Irvane' AND l.max_guests >= 2
  AND NOT EXISTS (SELECT 1 FROM booking b WHERE b.listing_id = l.listing_id
                  AND b.booking_status IN ('Confirmed', 'Pending')
                  AND b.check_in_date < DATE '2026-08-08' AND b.check_out_date > DATE '2026-08-01')
"""

SUSPENDED_HOST_LISTINGS = """
SELECT l.listing_id, p.host_id, u.status AS host_status, p.title
FROM listing l JOIN property p ON p.property_id = l.property_id JOIN users u ON u.user_id = p.host_id
WHERE l.availability_status = 'Available' AND u.status IN ('Suspended', 'Deactivated')
"""

ADMIN_APPROVALS = (
    _D
    + """
SELECT b.admin_id, CAST(date_trunc('month', b.booking_date) AS DATE) AS month, a.role,
       COUNT(*) AS approved, COUNT(CASE WHEN b.booking_status = 'Cancelled' THEN 1 END) AS cancelled
FROM b JOIN admins a ON a.user_id = b.admin_id
GROUP BY 1, 2, 3
"""
)

STALE_LISTINGS = """
SELECT l.listing_id,
       (SELECT MAX(b.check_in_date) FROM booking b WHERE b.listing_id = l.listing_id
         AND b.booking_status IN ('Confirmed', 'Completed') AND b.check_in_date < DATE '2026-07-01')
         AS last_check_in
FROM listing l
WHERE l.availability_status = 'Available'
  AND NOT EXISTS (SELECT 1 FROM booking b WHERE b.listing_id = l.listing_id
                  AND b.booking_status IN ('Confirmed', 'Completed')
                  AND b.check_in_date >= DATE '2026-07-01' - INTERVAL 180 DAY
                  AND b.check_in_date < DATE '2026-07-01')
"""

REVENUE_ROLLUP = (
    _D
    + """,
j AS (SELECT p.country, p.city, CAST(year(eb.check_in_date) AS INTEGER) AS year, eb.total_amount
      FROM eb JOIN listing l ON l.listing_id = eb.listing_id JOIN property p ON p.property_id = l.property_id)
SELECT 'city' AS level, country, city, year, COUNT(*) AS bookings,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM j GROUP BY country, city, year
UNION ALL
SELECT 'country', country, NULL, year, COUNT(*), CAST(SUM(total_amount) AS DECIMAL(20,2))
FROM j GROUP BY country, year
UNION ALL
SELECT 'year', NULL, NULL, year, COUNT(*), CAST(SUM(total_amount) AS DECIMAL(20,2)) FROM j GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, NULL, COUNT(*), CAST(SUM(total_amount) AS DECIMAL(20,2)) FROM j
"""
)

MONTHLY_RATING_TREND = (
    _D
    + f"""
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, COUNT(*) AS reviews,
       {_avg('SUM(rating)', 'COUNT(rating)')} AS avg_rating,
       {_avg('100 * COUNT(CASE WHEN rating = 5 THEN 1 END)', 'COUNT(rating)')} AS share_5
FROM r GROUP BY 1
"""
)

DUPLICATE_ACCOUNTS = """
WITH k AS (SELECT DISTINCT user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key FROM users),
     g AS (SELECT email_key, COUNT(DISTINCT user_id) AS group_size FROM k GROUP BY 1 HAVING COUNT(DISTINCT user_id) >= 2)
SELECT k.email_key, k.user_id, g.group_size FROM k JOIN g ON g.email_key = k.email_key
"""

REVIEW_MISMATCHES = (
    _D
    + """
SELECT r.review_id, r.booking_id,
       (b.guest_id IS NULL OR r.guest_id <> b.guest_id) AS guest_differs,
       (r.listing_id <> b.listing_id) AS listing_differs,
       b.booking_status
FROM r JOIN b ON b.booking_id = r.booking_id
WHERE b.guest_id IS NULL OR r.guest_id <> b.guest_id OR r.listing_id <> b.listing_id
"""
)

OVER_CAPACITY_BOOKINGS = (
    _D
    + """
SELECT eb.booking_id, eb.listing_id, eb.no_of_guests, l.max_guests,
       CAST(eb.no_of_guests - l.max_guests AS INTEGER) AS excess
FROM eb JOIN listing l ON l.listing_id = eb.listing_id
WHERE eb.no_of_guests > l.max_guests
"""
)

BOOKING_STATUS_MIX = (
    _D
    + f"""
SELECT month, booking_status, bookings,
       {_avg('100 * bookings', 'SUM(bookings) OVER (PARTITION BY month)')} AS share_pct
FROM (SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, booking_status, COUNT(*) AS bookings
      FROM b GROUP BY 1, 2) x
"""
)

PAYMENT_METHOD_MIX = (
    _D
    + f"""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method, COUNT(*) AS payments,
       COUNT(CASE WHEN payment_status = 'Completed' THEN 1 END) AS completed,
       COUNT(CASE WHEN payment_status = 'Failed' THEN 1 END) AS failed,
       COUNT(CASE WHEN payment_status = 'Refunded' THEN 1 END) AS refunded,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount,
       {_avg("100 * COUNT(CASE WHEN payment_status = 'Failed' THEN 1 END)", 'COUNT(*)')} AS failed_pct
FROM pay WHERE payment_date IS NOT NULL GROUP BY 1, 2
"""
)

GUEST_COHORT_RETENTION = (
    _D
    + """,
g AS (SELECT guest_id, CAST(date_trunc('month', MIN(booking_date)) AS DATE) AS cohort
      FROM eb WHERE guest_id IS NOT NULL GROUP BY guest_id),
m AS (SELECT DISTINCT eb.guest_id, g.cohort,
             CAST(date_diff('month', g.cohort, CAST(date_trunc('month', eb.booking_date) AS DATE)) AS INTEGER)
               AS months_after
      FROM eb JOIN g ON g.guest_id = eb.guest_id)
SELECT cohort, months_after, COUNT(*) AS guests,
       (SELECT COUNT(*) FROM g g2 WHERE g2.cohort = m.cohort) AS cohort_size
FROM m GROUP BY cohort, months_after
"""
)

HOST_PAYOUTS = (
    _D
    + """
SELECT p.host_id, CAST(date_trunc('month', pay.payment_date) AS DATE) AS month, COUNT(*) AS payments,
       CAST(COALESCE(SUM(CASE WHEN pay.payment_status = 'Completed' THEN pay.amount END), 0) AS DECIMAL(20,2)) AS paid,
       CAST(COALESCE(SUM(CASE WHEN pay.payment_status = 'Refunded' THEN pay.amount END), 0) AS DECIMAL(20,2))
         AS refunded,
       CAST(COALESCE(SUM(CASE WHEN pay.payment_status = 'Completed' THEN pay.amount END), 0)
            - COALESCE(SUM(CASE WHEN pay.payment_status = 'Refunded' THEN pay.amount END), 0) AS DECIMAL(21,2)) AS net
FROM pay JOIN (SELECT DISTINCT booking_id, listing_id FROM booking) b ON b.booking_id = pay.booking_id
JOIN listing l ON l.listing_id = b.listing_id JOIN property p ON p.property_id = l.property_id
WHERE pay.payment_date IS NOT NULL AND pay.payment_status IN ('Completed', 'Refunded')
GROUP BY 1, 2
"""
)

LISTING_REVPAR = """
WITH s AS (SELECT DISTINCT * FROM booking
           WHERE booking_status IN ('Confirmed', 'Completed') AND check_out_date > check_in_date
             AND listing_id IN (SELECT listing_id FROM listing)),
     n AS (SELECT listing_id, total_amount::DOUBLE / (check_out_date - check_in_date) AS amount,
                  CAST(date_trunc('month', UNNEST(range(check_in_date, check_out_date, INTERVAL 1 DAY))) AS DATE) AS month
           FROM s)
SELECT listing_id, month, SUM(amount) AS revenue, SUM(amount) / day(last_day(month)) AS revpar
FROM n GROUP BY listing_id, month
"""

STAY_PRICE_AT_BOOKING = """
WITH s AS (SELECT DISTINCT booking_id, listing_id, check_out_date - check_in_date AS nights, booking_date, total_amount
           FROM booking WHERE booking_status IN ('Confirmed', 'Completed') AND check_out_date > check_in_date),
     r AS (SELECT s.booking_id, ARG_MAX(h.price_per_night, (h.valid_from, h.price_per_night)) AS rate
           FROM s JOIN listing_price_history h ON h.listing_id = s.listing_id AND h.valid_from <= s.booking_date
           GROUP BY s.booking_id)
SELECT booking_id, listing_id, nights, rate AS nightly_rate, rate * nights AS expected_amount, total_amount,
       total_amount - rate * nights AS difference
FROM s LEFT JOIN r USING (booking_id)
"""
