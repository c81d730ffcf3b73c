"""Cross-check SQL for the dashboard reports, in DuckDB's dialect.

Each constant states one report over the whole star (default slice: every
calendar year, all services, all vendors), joining the calendar by date and
the dimensions by key as the dashboard does. Tests compare the Spark reports
with these on DuckDB.
"""

from tripmart.plans.star_sql import STAR_CTES

_CAL = " FROM fact f JOIN dim_calendar c ON CAST(f.pickup_datetime AS DATE) = c.date "

# Headline numbers of the slice.
TRIP_TOTALS = (
    STAR_CTES
    + """
SELECT count(*) AS total_trips, sum(total_amount) AS total_amount,
       CAST(sum(passenger_count) AS BIGINT) AS total_passenger, avg(duration_trip) AS avg_trip_duration,
       avg(fare_amount) AS avg_fare, avg(passenger_count) AS avg_total_passenger,
       avg(trip_distance_km) AS avg_trip_distance
FROM fact
"""
)

# Headline numbers of every slice that the filter offers.
SLICE_TOTALS = (
    STAR_CTES
    + """
, years AS (SELECT DISTINCT year FROM dim_calendar
), services AS (SELECT service_desc FROM dim_services UNION SELECT NULL
), vendors AS (SELECT vendor_desc FROM dim_vendors UNION SELECT NULL
), labelled AS (
    SELECT f.*, year(f.pickup_datetime) AS year, s.service_desc, v.vendor_desc
    FROM fact f JOIN dim_services s USING (service_key) JOIN dim_vendors v USING (vendor_key)
)
SELECT a.year AS year_from, b.year AS year_to, s.service_desc, v.vendor_desc,
       count(t.fat_key) AS total_trips, sum(t.total_amount) AS total_amount,
       CAST(sum(t.passenger_count) AS BIGINT) AS total_passenger, avg(t.duration_trip) AS avg_trip_duration,
       avg(t.fare_amount) AS avg_fare, avg(t.passenger_count) AS avg_total_passenger,
       avg(t.trip_distance_km) AS avg_trip_distance
FROM years a JOIN years b ON a.year <= b.year CROSS JOIN services s CROSS JOIN vendors v
LEFT JOIN labelled t ON t.year BETWEEN a.year AND b.year
     AND (s.service_desc IS NULL OR s.service_desc = t.service_desc)
     AND (v.vendor_desc IS NULL OR v.vendor_desc = t.vendor_desc)
GROUP BY ALL
"""
)

# Trips per pickup month.
TRIPS_BY_MONTH = (
    STAR_CTES
    + "SELECT count(*) AS total_trips, CAST(c.year AS VARCHAR) || '.' || c.month_name AS year_month, c.month, c.year"
    + _CAL
    + "GROUP BY c.year, c.month, c.month_name ORDER BY c.year, c.month"
)

# Trips per weekday, Sunday first.
TRIPS_BY_WEEKDAY = (
    STAR_CTES
    + "SELECT count(*) AS total_trips, c.day_of_week_name, c.day_of_week"
    + _CAL
    + "GROUP BY c.day_of_week_name, c.day_of_week ORDER BY c.day_of_week"
)

# Trips per vendor label.
TRIPS_BY_VENDOR = (
    STAR_CTES
    + """
SELECT count(*) AS total_trips, v.vendor_desc
FROM fact f JOIN dim_vendors v ON f.vendor_key = v.vendor_key GROUP BY v.vendor_desc
"""
)

# Extra charges per service label.
EXTRA_BY_SERVICE = (
    STAR_CTES
    + """
SELECT sum(f.extra) AS total_extra, s.service_desc
FROM fact f JOIN dim_services s ON f.service_key = s.service_key GROUP BY s.service_desc
"""
)

# Mean duration per weekday, rounded to two places.
AVG_DURATION_BY_WEEKDAY = (
    STAR_CTES
    + "SELECT round(avg(f.duration_trip), 2) AS avg_trip_duration_min, c.day_of_week_name, c.day_of_week"
    + _CAL
    + "GROUP BY c.day_of_week_name, c.day_of_week ORDER BY c.day_of_week"
)

# Mean kilometres per year and quarter, rounded to two places.
AVG_DISTANCE_BY_QUARTER = (
    STAR_CTES
    + "SELECT round(avg(f.trip_distance_km), 2) AS avg_trip_distance_km, c.quarter, c.year"
    + _CAL
    + "GROUP BY c.year, c.quarter ORDER BY c.year, c.quarter"
)

# Trips per payment label, a missing key forming a NULL group.
TRIPS_BY_PAYMENT = (
    STAR_CTES
    + """
SELECT count(*) AS total_trips, p.payment_desc
FROM fact f LEFT JOIN dim_payments p ON f.payment_key = p.payment_key GROUP BY p.payment_desc
"""
)

# Mean total amount per rate code label.
AVG_AMOUNT_BY_RATECODE = (
    STAR_CTES
    + """
SELECT avg(f.total_amount) AS avg_total_amount, r.ratecode_desc
FROM fact f LEFT JOIN dim_ratecodes r ON f.ratecode_key = r.ratecode_key GROUP BY r.ratecode_desc
"""
)

# Total amount per pickup year.
AMOUNT_BY_YEAR = (
    STAR_CTES + "SELECT sum(f.total_amount) AS total_amount, c.year" + _CAL + "GROUP BY c.year ORDER BY c.year"
)

# The five busiest pickup zone names, ties by name.
TOP_PICKUP_ZONES = (
    STAR_CTES
    + """
SELECT count(*) AS total_trips, z.zone AS pickup_zone
FROM fact f LEFT JOIN dim_pu_zones z ON f.pu_zone_key = z.pu_zone_key
GROUP BY z.zone ORDER BY total_trips DESC, pickup_zone ASC NULLS LAST LIMIT 5
"""
)

# The five busiest dropoff zone names, ties by name.
TOP_DROPOFF_ZONES = (
    STAR_CTES
    + """
SELECT count(*) AS total_trips, z.zone AS dropoff_zone
FROM fact f LEFT JOIN dim_do_zones z ON f.do_zone_key = z.do_zone_key
GROUP BY z.zone ORDER BY total_trips DESC, dropoff_zone ASC NULLS LAST LIMIT 5
"""
)

# Trips per service label and pickup month.
TRIPS_BY_SERVICE_MONTH = (
    STAR_CTES
    + """
SELECT count(*) AS total_trip, s.service_desc, CAST(c.year AS VARCHAR) || '.' || c.month_name AS year_month,
       c.month, c.year
FROM fact f JOIN dim_calendar c ON CAST(f.pickup_datetime AS DATE) = c.date
JOIN dim_services s ON f.service_key = s.service_key
GROUP BY s.service_desc, c.year, c.month, c.month_name ORDER BY c.year, c.month
"""
)

# Calendar years offered by the filter.
REPORT_YEAR_RANGE = STAR_CTES + "SELECT DISTINCT year FROM dim_calendar ORDER BY year"

# Service labels offered by the filter.
REPORT_SERVICE_OPTIONS = STAR_CTES + "SELECT DISTINCT service_desc FROM dim_services"

# Vendor labels offered by the filter.
REPORT_VENDOR_OPTIONS = STAR_CTES + "SELECT DISTINCT vendor_desc FROM dim_vendors"

# Trips per payment label with its percentage of all trips.
PAYMENT_SHARE = (
    STAR_CTES
    + """
, t AS (SELECT count(*) AS total_trips, p.payment_desc
        FROM fact f LEFT JOIN dim_payments p ON f.payment_key = p.payment_key GROUP BY p.payment_desc)
SELECT total_trips, payment_desc, 100.0 * total_trips / sum(total_trips) OVER () AS share_pct FROM t
"""
)

# Total amount per year with its percentage of the slice total.
REVENUE_SHARE_BY_YEAR = (
    STAR_CTES
    + ", t AS (SELECT sum(f.total_amount) AS total_amount, c.year"
    + _CAL
    + """GROUP BY c.year)
SELECT total_amount, year,
       CASE WHEN sum(total_amount) OVER () <> 0 THEN 100.0 * total_amount / sum(total_amount) OVER () END AS share_pct
FROM t ORDER BY year
"""
)

# Trips, revenue and mean fare per month, service label and vendor label.
MONTHLY_REVENUE_BY_SERVICE_VENDOR = (
    STAR_CTES
    + """
SELECT c.year, c.month, s.service_desc, v.vendor_desc, count(*) AS total_trips,
       sum(f.total_amount) AS total_amount, avg(f.fare_amount) AS avg_fare
FROM fact f JOIN dim_calendar c ON CAST(f.pickup_datetime AS DATE) = c.date
JOIN dim_services s ON f.service_key = s.service_key
JOIN dim_vendors v ON f.vendor_key = v.vendor_key
GROUP BY c.year, c.month, s.service_desc, v.vendor_desc
ORDER BY c.year, c.month, s.service_desc, v.vendor_desc
"""
)

# Trips and mean duration per pickup and dropoff zone name.
ZONE_PAIR_TRIP_COUNTS = (
    STAR_CTES
    + """
SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, count(*) AS total_trips,
       avg(f.duration_trip) AS avg_trip_duration
FROM fact f LEFT JOIN dim_pu_zones pz ON f.pu_zone_key = pz.pu_zone_key
LEFT JOIN dim_do_zones dz ON f.do_zone_key = dz.do_zone_key
GROUP BY pz.zone, dz.zone
"""
)

# Trips and revenue per pickup borough.
TRIPS_BY_PICKUP_BOROUGH = (
    STAR_CTES
    + """
SELECT z.borough, count(*) AS total_trips, sum(f.total_amount) AS total_amount
FROM fact f LEFT JOIN dim_pu_zones z ON f.pu_zone_key = z.pu_zone_key GROUP BY z.borough
"""
)

# Trips per month split by the calendar's weekend flag.
WEEKEND_TRIPS_BY_MONTH = (
    STAR_CTES
    + "SELECT c.year, c.month, c.is_weekend, count(*) AS total_trips"
    + _CAL
    + "GROUP BY c.year, c.month, c.is_weekend ORDER BY c.year, c.month, c.is_weekend"
)

# Trips, tip total and mean tip per payment label.
AVG_TIP_BY_PAYMENT = (
    STAR_CTES
    + """
SELECT p.payment_desc, count(*) AS total_trips, sum(f.tip_amount) AS total_tip, avg(f.tip_amount) AS avg_tip
FROM fact f LEFT JOIN dim_payments p ON f.payment_key = p.payment_key GROUP BY p.payment_desc
"""
)

# Trips and mean duration per weekday and pickup hour.
TRIPS_BY_PICKUP_HOUR = (
    STAR_CTES
    + """
SELECT c.day_of_week, c.day_of_week_name, CAST(hour(f.pickup_datetime) AS BIGINT) AS hour, count(*) AS total_trips,
       avg(f.duration_trip) AS avg_trip_duration
FROM fact f JOIN dim_calendar c ON CAST(f.pickup_datetime AS DATE) = c.date
GROUP BY c.day_of_week, c.day_of_week_name, hour(f.pickup_datetime)
ORDER BY c.day_of_week, hour
"""
)

# Trips per pickup month, those picked up in an airport zone, and their share.
AIRPORT_PICKUP_SHARE_BY_MONTH = (
    STAR_CTES
    + """
SELECT c.year, c.month, count(*) AS total_trips,
       CAST(count(*) FILTER (WHERE f.pu_zone_key IN (SELECT pu_zone_key FROM dim_pu_zones
                                                      WHERE service_zone = 'Airports')) AS BIGINT) AS airport_trips,
       100.0 * count(*) FILTER (WHERE f.pu_zone_key IN (SELECT pu_zone_key FROM dim_pu_zones
                                                         WHERE service_zone = 'Airports')) / count(*) AS airport_share_pct
FROM fact f JOIN dim_calendar c ON CAST(f.pickup_datetime AS DATE) = c.date
GROUP BY c.year, c.month ORDER BY c.year, c.month
"""
)

# Fare per kilometre per rate code label over trips with a positive distance.
FARE_PER_KM_BY_RATECODE = (
    STAR_CTES
    + """
SELECT r.ratecode_desc, count(*) AS total_trips, sum(f.trip_distance_km) AS total_km,
       sum(f.fare_amount) AS total_fare, sum(f.fare_amount) / sum(f.trip_distance_km) AS fare_per_km
FROM fact f LEFT JOIN dim_ratecodes r ON f.ratecode_key = r.ratecode_key
WHERE f.trip_distance_km > 0
GROUP BY r.ratecode_desc
"""
)
