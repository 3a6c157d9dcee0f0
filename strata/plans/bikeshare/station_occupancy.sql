-- Per station and UTC hour: snapshots seen and mean bikes and docks available.
WITH entries AS (
  SELECT last_updated, unnest(struct_extract(data, 'stations')) AS e
  FROM bike_feed_files
  WHERE type = 'station_status'
), flat AS (
  SELECT DISTINCT
    struct_extract(e, 'num_bikes_disabled') AS num_bikes_disabled,
    struct_extract(e, 'num_docks_disabled') AS num_docks_disabled,
    struct_extract(e, 'is_returning') AS is_returning,
    struct_extract(e, 'is_renting') AS is_renting,
    CASE WHEN struct_extract(e, 'vehicle_types_available') IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(struct_extract(e, 'vehicle_types_available'), lambda x: CASE WHEN x IS NULL THEN 'null' ELSE '{' || coalesce(CAST(struct_extract(x, 'count') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(x, 'vehicle_type_id') AS VARCHAR), 'null') || '}' END), ', ') || ']' END AS vehicle_types_available,
    struct_extract(e, 'num_ebikes_available') AS num_ebikes_available,
    struct_extract(e, 'is_installed') AS is_installed,
    struct_extract(e, 'last_reported') AS last_reported,
    struct_extract(e, 'num_scooters_unavailable') AS num_scooters_unavailable,
    struct_extract(e, 'num_docks_available') AS num_docks_available,
    struct_extract(e, 'num_bikes_available') AS num_bikes_available,
    struct_extract(e, 'station_id') AS station_id,
    struct_extract(e, 'num_scooters_available') AS num_scooters_available,
    last_updated AS last_updated,
    make_timestamp(CAST(last_updated AS BIGINT) * 1000000) AS last_updated_ts,
    make_timestamp(CAST(struct_extract(e, 'last_reported') AS BIGINT) * 1000000) AS last_reported_ts
  FROM entries
)
SELECT station_id,
       make_timestamp((last_updated // 3600) * 3600 * 1000000) AS hour,
       count(*) AS snapshots,
       CASE WHEN count(num_bikes_available) > 0 THEN CAST(sum(num_bikes_available) AS DOUBLE) / count(num_bikes_available) END AS mean_bikes_available,
       CASE WHEN count(num_docks_available) > 0 THEN CAST(sum(num_docks_available) AS DOUBLE) / count(num_docks_available) END AS mean_docks_available
FROM flat
WHERE station_id IS NOT NULL
GROUP BY 1, 2
