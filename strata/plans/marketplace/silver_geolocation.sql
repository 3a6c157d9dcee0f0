-- Silver geolocation: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  geolocation_zip_code_prefix AS geolocation_zip_code_prefix,
  CASE WHEN regexp_full_match(geolocation_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS geolocation_lat,
  CASE WHEN regexp_full_match(geolocation_lng, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS geolocation_lng,
  geolocation_city AS geolocation_city,
  geolocation_state AS geolocation_state
FROM mkt_geolocation
