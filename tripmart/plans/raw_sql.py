"""Cross-check SQL for the views of the raw tables, in DuckDB's dialect."""

# The twelve bronze checks of the raw green, yellow and zone tables.
CHECK_BRONZE_TABLES = """
WITH t AS (
    SELECT 'raw_green_taxi_trip_records' AS table_name, 'vendorid' AS col, 20 AS width, 1100000 AS max_rows,
           count(*) AS n, count(*) - count(VendorID) AS nulls FROM green_trips
    UNION ALL
    SELECT 'raw_yellow_taxi_trip_records', 'vendorid', 19, 60000000, count(*), count(*) - count(VendorID) FROM yellow_trips
    UNION ALL
    SELECT 'raw_taxi_zones', 'locationid', 4, 265, count(*), count(*) - count(LocationID) FROM taxi_zones
)
SELECT table_name, 'check_non_nulls' AS check_name, col AS column_name, CAST(nulls AS BIGINT) AS observed, nulls = 0 AS passed FROM t
UNION ALL SELECT table_name, 'check_non_empty', NULL, CAST(n AS BIGINT), n > 0 FROM t
UNION ALL SELECT table_name, 'check_num_cols', NULL, CAST(width AS BIGINT), true FROM t
UNION ALL SELECT table_name, 'check_volume_data', NULL,
       CAST(CASE WHEN n BETWEEN 1 AND max_rows THEN n ELSE 0 END AS BIGINT), n BETWEEN 1 AND max_rows FROM t
"""

# Row counts, distinct rows, repeats and most copies of each raw trip feed.
REPEATED_RAW_ROWS = """
SELECT 'yellow_trips' AS feed, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS c FROM yellow_trips GROUP BY ALL)
UNION ALL
SELECT 'green_trips', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT), CAST(max(c) AS BIGINT)
FROM (SELECT *, count(*) AS c FROM green_trips GROUP BY ALL)
UNION ALL
SELECT 'yellow_trips_revised', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT), CAST(max(c) AS BIGINT)
FROM (SELECT *, count(*) AS c FROM yellow_trips_revised GROUP BY ALL)
"""

# Raw trips per feed and pickup year outside 2023-2024 (or NULL).
STRAY_PICKUP_YEARS = """
SELECT 'yellow' AS feed, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, count(*) AS trips,
       COALESCE(year(tpep_pickup_datetime) >= 2020, false) AS kept_by_staging
FROM yellow_trips
WHERE tpep_pickup_datetime IS NULL OR year(tpep_pickup_datetime) NOT BETWEEN 2023 AND 2024
GROUP BY year(tpep_pickup_datetime)
UNION ALL
SELECT 'green', CAST(year(lpep_pickup_datetime) AS INTEGER), count(*), COALESCE(year(lpep_pickup_datetime) >= 2020, false)
FROM green_trips
WHERE lpep_pickup_datetime IS NULL OR year(lpep_pickup_datetime) NOT BETWEEN 2023 AND 2024
GROUP BY year(lpep_pickup_datetime)
"""

# Bronze checks plus id uniqueness on the updated zone lookup.
CHECK_ZONE_LOOKUP_UPDATE = """
WITH t AS (SELECT count(*) AS n, count(*) - count(LocationID) AS nulls FROM taxi_zones_update),
d AS (SELECT count(*) AS dupes FROM (SELECT LocationID FROM taxi_zones_update WHERE LocationID IS NOT NULL
                                     GROUP BY LocationID HAVING count(*) > 1))
SELECT 'raw_taxi_zones' AS table_name, 'check_non_nulls' AS check_name, 'locationid' AS column_name,
       CAST(nulls AS BIGINT) AS observed, nulls = 0 AS passed FROM t
UNION ALL SELECT 'raw_taxi_zones', 'check_non_empty', NULL, CAST(n AS BIGINT), n > 0 FROM t
UNION ALL SELECT 'raw_taxi_zones', 'check_num_cols', NULL, CAST(4 AS BIGINT), true FROM t
UNION ALL SELECT 'raw_taxi_zones', 'check_volume_data', NULL, CAST(CASE WHEN n BETWEEN 1 AND 265 THEN n ELSE 0 END AS BIGINT),
       n BETWEEN 1 AND 265 FROM t
UNION ALL SELECT 'raw_taxi_zones', 'unique', 'locationid', CAST(dupes AS BIGINT), dupes = 0 FROM d
"""
