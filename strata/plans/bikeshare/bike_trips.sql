-- Each time a bike reappears at least 100 metres from where it was last seen.
WITH bikes_entries AS (
  SELECT DISTINCT last_updated, e
  FROM (SELECT last_updated, unnest(struct_extract(data, 'bikes')) AS e FROM bike_feed_files WHERE type = 'bike_status')
  WHERE e.bike_id IS NOT NULL
), bikes AS (
  SELECT last_updated, e.* FROM bikes_entries
  WHERE last_updated NOT IN (SELECT last_updated FROM bikes_entries GROUP BY last_updated, e.bike_id HAVING count(*) > 1)
), moves AS (
  SELECT bike_id, last_updated, lat AS to_lat, lon AS to_lon,
         lag(last_updated) OVER w AS since, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon
  FROM bikes WHERE lat <> 0 AND lon <> 0
  WINDOW w AS (PARTITION BY bike_id ORDER BY last_updated)
)
SELECT bike_id, make_timestamp(since * 1000000) AS started_at, make_timestamp(last_updated * 1000000) AS ended_at,
       from_lat, from_lon, to_lat, to_lon,
       2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin((radians(to_lat) - radians(from_lat)) / 2), 2) + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin((radians(to_lon) - radians(from_lon)) / 2), 2)))) AS metres
FROM moves WHERE metres >= 100
