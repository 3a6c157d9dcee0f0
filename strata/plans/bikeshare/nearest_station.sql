-- For every bike's last known position, the nearest station: each bike is compared with all stations.
WITH bikes_entries AS (
  SELECT DISTINCT last_updated, e
  FROM (SELECT last_updated, unnest(struct_extract(data, 'bikes')) AS e FROM bike_feed_files WHERE type = 'bike_status')
  WHERE e.bike_id IS NOT NULL
), bikes AS (
  SELECT last_updated, e.* FROM bikes_entries
  WHERE last_updated NOT IN (SELECT last_updated FROM bikes_entries GROUP BY last_updated, e.bike_id HAVING count(*) > 1)
), stations_entries AS (
  SELECT DISTINCT last_updated, e
  FROM (SELECT last_updated, unnest(struct_extract(data, 'stations')) AS e FROM bike_feed_files WHERE type = 'station_information')
  WHERE e.station_id IS NOT NULL
), stations AS (
  SELECT last_updated, e.* FROM stations_entries
  WHERE last_updated NOT IN (SELECT last_updated FROM stations_entries GROUP BY last_updated, e.station_id HAVING count(*) > 1)
), last_bikes AS (
  SELECT bike_id, lat, lon FROM bikes QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY last_updated DESC) = 1
), last_stations AS (
  SELECT station_id, lat, lon FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC) = 1
), near AS (
  SELECT b.bike_id, s.station_id,
         2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin((radians(s.lat) - radians(b.lat)) / 2), 2) + cos(radians(b.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(b.lon)) / 2), 2)))) AS metres
  FROM last_bikes b JOIN last_stations s ON b.lat <> 0 AND b.lon <> 0 AND s.lat <> 0 AND s.lon <> 0
  QUALIFY row_number() OVER (PARTITION BY b.bike_id ORDER BY metres, s.station_id) = 1
)
SELECT b.bike_id, n.station_id, n.metres FROM last_bikes b LEFT JOIN near n ON b.bike_id = n.bike_id
