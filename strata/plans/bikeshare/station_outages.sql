-- Periods in which a station had no bikes, had no free docks or did not rent. An outage starts at an
-- entry that it applies to after one that it does not apply to, and lasts until the next such entry.
WITH status_entries AS (
  SELECT DISTINCT last_updated, e
  FROM (SELECT last_updated, unnest(struct_extract(data, 'stations')) AS e FROM bike_feed_files WHERE type = 'station_status')
  WHERE e.station_id IS NOT NULL
), status AS (
  SELECT last_updated, e.* FROM status_entries
  WHERE last_updated NOT IN (SELECT last_updated FROM status_entries GROUP BY last_updated, e.station_id HAVING count(*) > 1)
), kinds AS (
  SELECT station_id, last_updated, 'no_bikes' AS kind, coalesce(num_bikes_available = 0, false) AS out FROM status
  UNION ALL SELECT station_id, last_updated, 'no_docks', coalesce(num_docks_available = 0, false) FROM status
  UNION ALL SELECT station_id, last_updated, 'not_renting', coalesce(is_renting = 0, false) FROM status
), begins AS (
  SELECT station_id, kind, last_updated AS began FROM kinds
  QUALIFY out AND NOT coalesce(lag(out) OVER (PARTITION BY station_id, kind ORDER BY last_updated), false)
), periods AS (
  SELECT b.station_id, b.kind, b.began,
         (SELECT min(k.last_updated) FROM kinds k WHERE k.station_id = b.station_id AND k.kind = b.kind AND k.last_updated > b.began AND NOT k.out) AS over
  FROM begins b
)
SELECT p.station_id, p.kind, make_timestamp(p.began * 1000000) AS started_at, make_timestamp(p.over * 1000000) AS ended_at,
       count(*) AS snapshots
FROM periods p JOIN kinds k ON k.station_id = p.station_id AND k.kind = p.kind AND k.last_updated >= p.began AND (p.over IS NULL OR k.last_updated < p.over)
GROUP BY p.station_id, p.kind, p.began, p.over
