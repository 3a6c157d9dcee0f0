-- Per vehicle_type_id: its entry from the newest accepted vehicle_types snapshot listing it.
-- Entries with a NULL key are left out; a snapshot that gives one key two
-- different entries is rejected whole.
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
), entries_kept AS (
  SELECT DISTINCT form_factor, propulsion_type, vehicle_type_id, last_updated FROM flat WHERE vehicle_type_id IS NOT NULL
), rejected AS (
  SELECT DISTINCT last_updated FROM entries_kept GROUP BY last_updated, vehicle_type_id HAVING count(*) > 1
)
SELECT * FROM entries_kept
WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
QUALIFY row_number() OVER (PARTITION BY vehicle_type_id ORDER BY last_updated DESC) = 1
