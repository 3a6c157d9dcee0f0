-- Per bike_id: its entry from the newest accepted bike_status snapshot listing it.
-- Entries with a NULL key are left out; a snapshot that gives one key two
-- different entries is rejected whole.
WITH entries AS (
  SELECT last_updated, unnest(struct_extract(data, 'bikes')) AS e
  FROM bike_feed_files
  WHERE type = 'bike_status'
), flat AS (
  SELECT DISTINCT
    struct_extract(e, 'bike_id') AS bike_id,
    struct_extract(e, 'vehicle_type_id') AS vehicle_type_id,
    struct_extract(e, 'lat') AS lat,
    struct_extract(e, 'lon') AS lon,
    struct_extract(e, 'current_range_meters') AS current_range_meters,
    CASE WHEN struct_extract(e, 'rental_uris') IS NULL THEN NULL ELSE '{' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'android') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'ios') AS VARCHAR), 'null') || '}' END AS rental_uris,
    struct_extract(e, 'is_reserved') AS is_reserved,
    struct_extract(e, 'is_disabled') AS is_disabled,
    last_updated AS last_updated,
    make_timestamp(CAST(last_updated AS BIGINT) * 1000000) AS last_updated_ts
  FROM entries
), entries_kept AS (
  SELECT DISTINCT bike_id, vehicle_type_id, lat, lon, current_range_meters, rental_uris, is_reserved, is_disabled, last_updated FROM flat WHERE bike_id IS NOT NULL
), rejected AS (
  SELECT DISTINCT last_updated FROM entries_kept GROUP BY last_updated, bike_id HAVING count(*) > 1
)
SELECT * FROM entries_kept
WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY last_updated DESC) = 1
