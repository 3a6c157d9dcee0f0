-- Per station_id: its entry from the newest accepted station_status snapshot listing it.
-- Entries with a NULL key are left out; a snapshot that gives one key two
-- different entries is rejected whole.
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
), entries_kept AS (
  SELECT DISTINCT num_bikes_disabled, num_docks_disabled, is_returning, is_renting, vehicle_types_available, num_ebikes_available, is_installed, last_reported, num_scooters_unavailable, num_docks_available, num_bikes_available, station_id, num_scooters_available, last_updated, last_updated_ts, last_reported_ts FROM flat WHERE station_id IS NOT NULL
), rejected AS (
  SELECT DISTINCT last_updated FROM entries_kept GROUP BY last_updated, station_id HAVING count(*) > 1
)
SELECT * FROM entries_kept
WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC) = 1
