-- Per station_id: its entry from the newest accepted station_information snapshot listing it.
-- Entries with a NULL key are left out; a snapshot that gives one key two
-- different entries is rejected whole.
WITH entries AS (
  SELECT last_updated, unnest(struct_extract(data, 'stations')) AS e
  FROM bike_feed_files
  WHERE type = 'station_information'
), flat AS (
  SELECT DISTINCT
    struct_extract(e, 'station_id') AS station_id,
    struct_extract(e, 'name') AS name,
    struct_extract(e, 'short_name') AS short_name,
    struct_extract(e, 'lat') AS lat,
    struct_extract(e, 'lon') AS lon,
    CASE WHEN struct_extract(e, 'rental_uris') IS NULL THEN NULL ELSE '{' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'android') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(struct_extract(e, 'rental_uris'), 'ios') AS VARCHAR), 'null') || '}' END AS rental_uris,
    last_updated AS last_updated,
    make_timestamp(CAST(last_updated AS BIGINT) * 1000000) AS last_updated_ts
  FROM entries
), entries_kept AS (
  SELECT DISTINCT station_id, name, short_name, lat, lon, rental_uris, last_updated FROM flat WHERE station_id IS NOT NULL
), rejected AS (
  SELECT DISTINCT last_updated FROM entries_kept GROUP BY last_updated, station_id HAVING count(*) > 1
)
SELECT * FROM entries_kept
WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC) = 1
