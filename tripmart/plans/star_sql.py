"""Cross-check SQL for the staged trips and the star, in DuckDB's dialect.

An independent statement of what staging and the star compute, over the raw
tables registered as views under their own names. Tests run it on DuckDB and
compare with the Spark jobs; the report SQL in ``reports_sql`` builds on it.
Audit timestamps are left out, as they hold the time of a run.
"""

# CTEs from raw tables to the star: stg, zones, the seven dimensions, fact.
STAR_CTES = """
WITH conformed AS (
    SELECT CAST(VendorID AS BIGINT) AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           COALESCE(CAST(passenger_count AS BIGINT), 1) AS passenger_count,
           trip_distance,
           CAST(RatecodeID AS BIGINT) AS ratecode_id,
           CAST(PULocationID AS BIGINT) AS pu_location_id,
           CAST(DOLocationID AS BIGINT) AS do_location_id,
           CAST(payment_type AS BIGINT) AS payment_id,
           CAST(1 AS BIGINT) AS service_id,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           COALESCE(Airport_fee, 0) AS fee,
           COALESCE(congestion_surcharge, 0) AS congestion_surcharge
    FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
    UNION ALL
    SELECT CAST(VendorID AS BIGINT),
           lpep_pickup_datetime,
           lpep_dropoff_datetime,
           COALESCE(CAST(passenger_count AS BIGINT), 1),
           trip_distance,
           CAST(RatecodeID AS BIGINT),
           CAST(PULocationID AS BIGINT),
           CAST(DOLocationID AS BIGINT),
           CAST(payment_type AS BIGINT),
           CAST(2 AS BIGINT),
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           COALESCE(ehail_fee, 0),
           COALESCE(congestion_surcharge, 0)
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
), stg AS (
    SELECT md5(
             COALESCE(CAST(vendor_id AS VARCHAR), '') || '-' ||
             COALESCE(CAST(payment_id AS VARCHAR), '') || '-' ||
             COALESCE(CAST(ratecode_id AS VARCHAR), '') || '-' ||
             COALESCE(CAST(service_id AS VARCHAR), '') || '-' ||
             COALESCE(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '') || '-' ||
             COALESCE(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || '-' ||
             COALESCE(CAST(pu_location_id AS VARCHAR), '') || '-' ||
             COALESCE(CAST(do_location_id AS VARCHAR), '')
           ) AS fat_key,
           vendor_id, pickup_datetime, dropoff_datetime,
           date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_trip,
           passenger_count, trip_distance,
           CASE WHEN trip_distance < 0 THEN round(trip_distance * 0.1609344, 2)
                WHEN trip_distance > 0 THEN round(trip_distance * 1.609344, 2) END AS trip_distance_km,
           ratecode_id, pu_location_id, do_location_id, payment_id, service_id,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           fee, congestion_surcharge
    FROM (SELECT DISTINCT * FROM conformed)
), zones AS (
    SELECT md5(CAST(LocationID AS VARCHAR) || '-' || COALESCE(Borough, '')) AS zone_key,
           CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone
    FROM taxi_zones
), dim_vendors AS (
    SELECT md5(CAST(vendor_id AS VARCHAR)) AS vendor_key, vendor_id,
           CASE vendor_id WHEN 1 THEN 'CREATIVE MOBILE TECHNOLOGIES, LLC' WHEN 2 THEN 'VERIFONE INC'
                ELSE 'UNKNOW' END AS vendor_desc
    FROM (SELECT DISTINCT vendor_id FROM stg WHERE vendor_id IS NOT NULL)
), dim_services AS (
    SELECT md5(CAST(service_id AS VARCHAR)) AS service_key, service_id,
           CASE service_id WHEN 1 THEN 'YELLOW' WHEN 2 THEN 'GREEN' END AS service_desc
    FROM (SELECT DISTINCT service_id FROM stg WHERE vendor_id IS NOT NULL)
), dim_payments AS (
    SELECT md5(CAST(payment_id AS VARCHAR)) AS payment_key, payment_id,
           CASE payment_id WHEN 1 THEN 'CREDIT CARD' WHEN 2 THEN 'CASH' WHEN 3 THEN 'NO CHARGE'
                WHEN 4 THEN 'DISPUTE' WHEN 5 THEN 'UNKNOWN' WHEN 6 THEN 'VOIDED TRIP' ELSE 'N/D' END AS payment_desc
    FROM (SELECT DISTINCT payment_id FROM stg WHERE vendor_id IS NOT NULL AND payment_id IS NOT NULL)
), dim_ratecodes AS (
    SELECT md5(CAST(ratecode_id AS VARCHAR)) AS ratecode_key, ratecode_id,
           CASE ratecode_id WHEN 1 THEN 'STANDARD RATE' WHEN 2 THEN 'JFK' WHEN 3 THEN 'NEWARK'
                WHEN 4 THEN 'NASSAU OR WESTCHESTER' WHEN 5 THEN 'NEGORIATED FARE' WHEN 6 THEN 'GROUP RIDE'
                ELSE 'UNKNOW' END AS ratecode_desc
    FROM (SELECT DISTINCT ratecode_id FROM stg WHERE vendor_id IS NOT NULL AND ratecode_id IS NOT NULL)
), dim_pu_zones AS (
    SELECT zone_key AS pu_zone_key, location_id AS pu_location_id, borough, zone, service_zone
    FROM zones
    WHERE location_id IN (SELECT pu_location_id FROM stg WHERE vendor_id IS NOT NULL)
), dim_do_zones AS (
    SELECT zone_key AS do_zone_key, location_id AS do_location_id, borough, zone, service_zone
    FROM zones
    WHERE location_id IN (SELECT do_location_id FROM stg WHERE vendor_id IS NOT NULL)
), dim_calendar AS (
    SELECT md5(CAST(date AS VARCHAR)) AS date_key, date,
           year(date) AS year, quarter(date) AS quarter, month(date) AS month, monthname(date) AS month_name,
           day(date) AS day, dayofweek(date) AS day_of_week, dayname(date) AS day_of_week_name,
           dayofweek(date) IN (6, 7) AS is_weekend, NOT (dayofweek(date) IN (6, 7)) AS is_weekday
    FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS date FROM stg)
), fact AS (
    SELECT DISTINCT s.fat_key, v.vendor_key, r.ratecode_key, p.payment_key, sv.service_key,
           pz.pu_zone_key, dz.do_zone_key, s.passenger_count, s.trip_distance, s.trip_distance_km,
           s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.improvement_surcharge,
           s.total_amount, s.fee, s.congestion_surcharge, s.pickup_datetime, s.dropoff_datetime, s.duration_trip
    FROM stg s
    JOIN dim_payments p ON s.payment_id = p.payment_id
    JOIN dim_ratecodes r ON s.ratecode_id = r.ratecode_id
    JOIN dim_services sv ON s.service_id = sv.service_id
    JOIN dim_vendors v ON s.vendor_id = v.vendor_id
    JOIN dim_pu_zones pz ON s.pu_location_id = pz.pu_location_id
    JOIN dim_do_zones dz ON s.do_location_id = dz.do_location_id
)
"""

# Fact rows without the audit columns.
FACT_TRIPS_WITHOUT_AUDIT = STAR_CTES + "SELECT * FROM fact"

# Trip keys held by two or more fact rows.
REVERSAL_KEY_GROUPS = (
    STAR_CTES
    + """
SELECT fat_key, count(*) AS rows, sum(total_amount) AS net_total_amount,
       min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount
FROM fact GROUP BY fat_key HAVING count(*) >= 2
"""
)

# Staged trips per service and the first reason that keeps them from the fact.
FACT_EXCLUDED_TRIPS = (
    STAR_CTES
    + """
SELECT service_id, reason, count(*) AS trips FROM (
    SELECT service_id,
           CASE WHEN vendor_id IS NULL THEN 'null_vendor'
                WHEN payment_id IS NULL THEN 'null_payment'
                WHEN ratecode_id IS NULL THEN 'null_ratecode'
                WHEN pu_location_id IS NULL OR pu_location_id NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_pickup_zone'
                WHEN do_location_id IS NULL OR do_location_id NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_dropoff_zone'
           END AS reason
    FROM stg
) WHERE reason IS NOT NULL
GROUP BY service_id, reason
"""
)

# Staged trips per service with each kept anomaly, zero counts included.
TRIP_ANOMALY_COUNTS = (
    STAR_CTES
    + """
SELECT service_id, 'negative_duration' AS anomaly, CAST(count_if(duration_trip < 0) AS BIGINT) AS trips FROM stg GROUP BY service_id
UNION ALL SELECT service_id, 'null_distance_km', CAST(count_if(trip_distance_km IS NULL) AS BIGINT) FROM stg GROUP BY service_id
UNION ALL SELECT service_id, 'negative_distance', CAST(count_if(trip_distance < 0) AS BIGINT) FROM stg GROUP BY service_id
UNION ALL SELECT service_id, 'null_vendor', CAST(count_if(vendor_id IS NULL) AS BIGINT) FROM stg GROUP BY service_id
"""
)

# The 22 silver checks of the star: not-NULL counts, repeated keys, unknown service labels.
CHECK_SILVER_STAR = (
    STAR_CTES
    + """
, nn AS (
    SELECT 'fat_trips' AS t, 'fat_key' AS c, count(*) - count(fat_key) AS o FROM fact
    UNION ALL SELECT 'fat_trips', 'vendor_key', count(*) - count(vendor_key) FROM fact
    UNION ALL SELECT 'fat_trips', 'ratecode_key', count(*) - count(ratecode_key) FROM fact
    UNION ALL SELECT 'fat_trips', 'payment_key', count(*) - count(payment_key) FROM fact
    UNION ALL SELECT 'fat_trips', 'service_key', count(*) - count(service_key) FROM fact
    UNION ALL SELECT 'fat_trips', 'pu_zone_key', count(*) - count(pu_zone_key) FROM fact
    UNION ALL SELECT 'fat_trips', 'do_zone_key', count(*) - count(do_zone_key) FROM fact
    UNION ALL SELECT 'dim_payments', 'payment_desc', count(*) - count(payment_desc) FROM dim_payments
    UNION ALL SELECT 'dim_ratecodes', 'ratecode_desc', count(*) - count(ratecode_desc) FROM dim_ratecodes
    UNION ALL SELECT 'dim_services', 'service_desc', count(*) - count(service_desc) FROM dim_services
    UNION ALL SELECT 'dim_vendors', 'vendor_desc', count(*) - count(vendor_desc) FROM dim_vendors
    UNION ALL SELECT 'dim_pu_zones', 'pu_location_id', count(*) - count(pu_location_id) FROM dim_pu_zones
    UNION ALL SELECT 'dim_do_zones', 'do_location_id', count(*) - count(do_location_id) FROM dim_do_zones
    UNION ALL SELECT 'dim_calendar', 'date', count(*) - count(date) FROM dim_calendar
), uq AS (
    SELECT 'dim_payments' AS t, 'payment_id' AS c, (SELECT count(*) FROM (SELECT payment_id FROM dim_payments
        WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)) AS o
    UNION ALL SELECT 'dim_ratecodes', 'ratecode_id', (SELECT count(*) FROM (SELECT ratecode_id FROM dim_ratecodes
        WHERE ratecode_id IS NOT NULL GROUP BY ratecode_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_services', 'service_id', (SELECT count(*) FROM (SELECT service_id FROM dim_services
        WHERE service_id IS NOT NULL GROUP BY service_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_vendors', 'vendor_id', (SELECT count(*) FROM (SELECT vendor_id FROM dim_vendors
        WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_pu_zones', 'pu_zone_key', (SELECT count(*) FROM (SELECT pu_zone_key FROM dim_pu_zones
        WHERE pu_zone_key IS NOT NULL GROUP BY pu_zone_key HAVING count(*) > 1))
    UNION ALL SELECT 'dim_do_zones', 'do_zone_key', (SELECT count(*) FROM (SELECT do_zone_key FROM dim_do_zones
        WHERE do_zone_key IS NOT NULL GROUP BY do_zone_key HAVING count(*) > 1))
    UNION ALL SELECT 'dim_calendar', 'date_key', (SELECT count(*) FROM (SELECT date_key FROM dim_calendar
        WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))
)
SELECT t AS table_name, 'not_null' AS check_name, c AS column_name, CAST(o AS BIGINT) AS observed, o = 0 AS passed FROM nn
UNION ALL SELECT t, 'unique', c, CAST(o AS BIGINT), o = 0 FROM uq
UNION ALL SELECT 'dim_services', 'accepted_values', 'service_desc', CAST(count(DISTINCT service_desc) AS BIGINT),
       count(DISTINCT service_desc) = 0
FROM dim_services WHERE service_desc IS NOT NULL AND service_desc NOT IN ('GREEN', 'YELLOW')
"""
)
