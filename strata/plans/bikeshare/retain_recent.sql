-- Bronze rows dated (UTC date of the snapshot) on or after the newest
-- snapshot's date minus seven days.
WITH bronze AS (
SELECT DISTINCT source_file, type, last_updated, ttl, version,
       make_timestamp(CAST(last_updated AS BIGINT) * 1000000) AS last_updated_ts,
       CAST(len(struct_extract(data, 'bikes')) AS INTEGER) AS n_bikes,
       CAST(len(struct_extract(data, 'plans')) AS INTEGER) AS n_plans,
       CAST(len(struct_extract(data, 'stations')) AS INTEGER) AS n_stations,
       CAST(len(struct_extract(data, 'vehicle_types')) AS INTEGER) AS n_vehicle_types
FROM bike_feed_files
)
SELECT * FROM bronze
WHERE CAST(last_updated_ts AS DATE) >= (SELECT max(CAST(last_updated_ts AS DATE)) FROM bronze) - 7
