-- Per feed: snapshots that give one key two different entries, and entries with a NULL key.
WITH bike_status_flat AS (
  SELECT DISTINCT
      struct_extract(e, 'bike_id') AS bike_id,
      struct_extract(e, 'vehicle_type_id') AS vehicle_type_id,
      struct_extract(e, 'lat') AS lat,
      struct_extract(e, 'lon') AS lon,
      struct_extract(e, 'current_range_meters') AS current_range_meters,
      CASE WHEN struct_extract(e, 'rental_uris') IS NULL THEN NULL ELSE '{' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'android') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'ios') AS VARCHAR), 'null') || '}' END AS rental_uris,
      struct_extract(e, 'is_reserved') AS is_reserved,
      struct_extract(e, 'is_disabled') AS is_disabled,
      last_updated AS last_updated
  FROM (SELECT last_updated, unnest(struct_extract(data, 'bikes')) AS e FROM bike_feed_files WHERE type = 'bike_status')
),
station_information_flat AS (
  SELECT DISTINCT
      struct_extract(e, 'station_id') AS station_id,
      struct_extract(e, 'name') AS name,
      struct_extract(e, 'short_name') AS short_name,
      struct_extract(e, 'lat') AS lat,
      struct_extract(e, 'lon') AS lon,
      CASE WHEN struct_extract(e, 'rental_uris') IS NULL THEN NULL ELSE '{' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'android') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'ios') AS VARCHAR), 'null') || '}' END AS rental_uris,
      last_updated AS last_updated
  FROM (SELECT last_updated, unnest(struct_extract(data, 'stations')) AS e FROM bike_feed_files WHERE type = 'station_information')
),
station_status_flat AS (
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
  FROM (SELECT last_updated, unnest(struct_extract(data, 'stations')) AS e FROM bike_feed_files WHERE type = 'station_status')
),
system_pricing_plan_flat AS (
  SELECT DISTINCT
      struct_extract(e, 'currency') AS currency,
      struct_extract(e, 'description') AS description,
      struct_extract(e, 'name') AS name,
      struct_extract(e, 'price') AS price,
      struct_extract(e, 'plan_id') AS plan_id,
      struct_extract(e, 'is_taxable') AS is_taxable,
      CASE WHEN struct_extract(e, 'per_min_pricing') IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(struct_extract(e, 'per_min_pricing'), lambda x: CASE WHEN x IS NULL THEN 'null' ELSE '{' || coalesce(CAST(struct_extract(x, 'interval') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(x, 'rate') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(x, 'start') AS VARCHAR), 'null') || '}' END), ', ') || ']' END AS per_min_pricing,
      last_updated AS last_updated
  FROM (SELECT last_updated, unnest(struct_extract(data, 'plans')) AS e FROM bike_feed_files WHERE type = 'system_pricing_plan')
),
vehicle_types_flat AS (
  SELECT DISTINCT
      struct_extract(e, 'form_factor') AS form_factor,
      struct_extract(e, 'propulsion_type') AS propulsion_type,
      struct_extract(e, 'vehicle_type_id') AS vehicle_type_id,
      last_updated AS last_updated
  FROM (SELECT last_updated, unnest(struct_extract(data, 'vehicle_types')) AS e FROM bike_feed_files WHERE type = 'vehicle_types')
)
SELECT 'bike_status' AS feed, 'conflicting entries' AS finding, last_updated, count(*) AS entries
FROM (SELECT last_updated, bike_id FROM bike_status_flat WHERE bike_id IS NOT NULL GROUP BY last_updated, bike_id HAVING count(*) > 1)
GROUP BY last_updated
UNION ALL
SELECT 'bike_status' AS feed, 'null key' AS finding, last_updated, count(*) AS entries
FROM bike_status_flat WHERE bike_id IS NULL
GROUP BY last_updated
UNION ALL
SELECT 'station_information' AS feed, 'conflicting entries' AS finding, last_updated, count(*) AS entries
FROM (SELECT last_updated, station_id FROM station_information_flat WHERE station_id IS NOT NULL GROUP BY last_updated, station_id HAVING count(*) > 1)
GROUP BY last_updated
UNION ALL
SELECT 'station_information' AS feed, 'null key' AS finding, last_updated, count(*) AS entries
FROM station_information_flat WHERE station_id IS NULL
GROUP BY last_updated
UNION ALL
SELECT 'station_status' AS feed, 'conflicting entries' AS finding, last_updated, count(*) AS entries
FROM (SELECT last_updated, station_id FROM station_status_flat WHERE station_id IS NOT NULL GROUP BY last_updated, station_id HAVING count(*) > 1)
GROUP BY last_updated
UNION ALL
SELECT 'station_status' AS feed, 'null key' AS finding, last_updated, count(*) AS entries
FROM station_status_flat WHERE station_id IS NULL
GROUP BY last_updated
UNION ALL
SELECT 'system_pricing_plan' AS feed, 'conflicting entries' AS finding, last_updated, count(*) AS entries
FROM (SELECT last_updated, plan_id FROM system_pricing_plan_flat WHERE plan_id IS NOT NULL GROUP BY last_updated, plan_id HAVING count(*) > 1)
GROUP BY last_updated
UNION ALL
SELECT 'system_pricing_plan' AS feed, 'null key' AS finding, last_updated, count(*) AS entries
FROM system_pricing_plan_flat WHERE plan_id IS NULL
GROUP BY last_updated
UNION ALL
SELECT 'vehicle_types' AS feed, 'conflicting entries' AS finding, last_updated, count(*) AS entries
FROM (SELECT last_updated, vehicle_type_id FROM vehicle_types_flat WHERE vehicle_type_id IS NOT NULL GROUP BY last_updated, vehicle_type_id HAVING count(*) > 1)
GROUP BY last_updated
UNION ALL
SELECT 'vehicle_types' AS feed, 'null key' AS finding, last_updated, count(*) AS entries
FROM vehicle_types_flat WHERE vehicle_type_id IS NULL
GROUP BY last_updated
