-- Every bike_status snapshot flattened into distinct typed rows.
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
)
SELECT * FROM flat
