-- Every vehicle_types snapshot flattened into distinct typed rows.
WITH entries AS (
  SELECT last_updated, unnest(struct_extract(data, 'vehicle_types')) AS e
  FROM bike_feed_files
  WHERE type = 'vehicle_types'
), flat AS (
  SELECT DISTINCT
    struct_extract(e, 'form_factor') AS form_factor,
    struct_extract(e, 'propulsion_type') AS propulsion_type,
    struct_extract(e, 'vehicle_type_id') AS vehicle_type_id,
    last_updated AS last_updated
  FROM entries
)
SELECT * FROM flat
