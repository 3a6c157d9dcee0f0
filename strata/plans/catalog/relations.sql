-- Links between the current catalog entities, with the entities whose url they equal.
WITH films AS (
  WITH files AS (
    SELECT DISTINCT source_file, content FROM catalog_files
  ), envelopes AS (
    SELECT source_file,
           unnest(from_json(content, '[{"type": "VARCHAR", "data": ["JSON"], "ttl": "BIGINT", "version": "DOUBLE", "last_updated": "DOUBLE"}]')) AS e
    FROM files
  ), entities AS (
    SELECT e.last_updated AS last_updated, make_timestamp(CAST(round(e.last_updated * 1000000) AS BIGINT)) AS last_updated_ts, unnest(e.data) AS x
    FROM envelopes
    WHERE e.type = 'films'
  ), flat AS (
    SELECT DISTINCT last_updated, last_updated_ts,
           json_extract_string(x, '$.id') AS id,
           json_extract_string(x, '$.title') AS title,
           json_extract_string(x, '$.original_title') AS original_title,
           json_extract_string(x, '$.original_title_romanised') AS original_title_romanised,
           json_extract_string(x, '$.image') AS image,
           json_extract_string(x, '$.movie_banner') AS movie_banner,
           json_extract_string(x, '$.description') AS description,
           json_extract_string(x, '$.director') AS director,
           json_extract_string(x, '$.producer') AS producer,
           json_extract_string(x, '$.release_date') AS release_date,
           json_extract_string(x, '$.running_time') AS running_time,
           json_extract_string(x, '$.rt_score') AS rt_score,
           from_json(json_extract(x, '$.people'), '["VARCHAR"]') AS people,
           from_json(json_extract(x, '$.species'), '["VARCHAR"]') AS species,
           from_json(json_extract(x, '$.locations'), '["VARCHAR"]') AS locations,
           from_json(json_extract(x, '$.vehicles'), '["VARCHAR"]') AS vehicles,
           json_extract_string(x, '$.url') AS url
    FROM entities
  ), keyed AS (
    SELECT * FROM flat WHERE id IS NOT NULL
  ), rejected AS (
    SELECT DISTINCT last_updated FROM keyed GROUP BY last_updated, id HAVING count(*) > 1
  )
  SELECT *, last_updated_ts AS date_ref_carga, (SELECT timezone('UTC', max(landed_at)) FROM catalog_files) AS processed_at
  FROM keyed
  WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) = 1
), people AS (
  WITH files AS (
    SELECT DISTINCT source_file, content FROM catalog_files
  ), envelopes AS (
    SELECT source_file,
           unnest(from_json(content, '[{"type": "VARCHAR", "data": ["JSON"], "ttl": "BIGINT", "version": "DOUBLE", "last_updated": "DOUBLE"}]')) AS e
    FROM files
  ), entities AS (
    SELECT e.last_updated AS last_updated, make_timestamp(CAST(round(e.last_updated * 1000000) AS BIGINT)) AS last_updated_ts, unnest(e.data) AS x
    FROM envelopes
    WHERE e.type = 'people'
  ), flat AS (
    SELECT DISTINCT last_updated, last_updated_ts,
           json_extract_string(x, '$.id') AS id,
           json_extract_string(x, '$.name') AS name,
           json_extract_string(x, '$.gender') AS gender,
           json_extract_string(x, '$.age') AS age,
           json_extract_string(x, '$.eye_color') AS eye_color,
           json_extract_string(x, '$.hair_color') AS hair_color,
           from_json(json_extract(x, '$.films'), '["VARCHAR"]') AS films,
           json_extract_string(x, '$.species') AS species,
           json_extract_string(x, '$.url') AS url
    FROM entities
  ), keyed AS (
    SELECT * FROM flat WHERE id IS NOT NULL
  ), rejected AS (
    SELECT DISTINCT last_updated FROM keyed GROUP BY last_updated, id HAVING count(*) > 1
  )
  SELECT *, last_updated_ts AS date_ref_carga, (SELECT timezone('UTC', max(landed_at)) FROM catalog_files) AS processed_at
  FROM keyed
  WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) = 1
), locations AS (
  WITH files AS (
    SELECT DISTINCT source_file, content FROM catalog_files
  ), envelopes AS (
    SELECT source_file,
           unnest(from_json(content, '[{"type": "VARCHAR", "data": ["JSON"], "ttl": "BIGINT", "version": "DOUBLE", "last_updated": "DOUBLE"}]')) AS e
    FROM files
  ), entities AS (
    SELECT e.last_updated AS last_updated, make_timestamp(CAST(round(e.last_updated * 1000000) AS BIGINT)) AS last_updated_ts, unnest(e.data) AS x
    FROM envelopes
    WHERE e.type = 'locations'
  ), flat AS (
    SELECT DISTINCT last_updated, last_updated_ts,
           json_extract_string(x, '$.id') AS id,
           json_extract_string(x, '$.name') AS name,
           json_extract_string(x, '$.climate') AS climate,
           json_extract_string(x, '$.terrain') AS terrain,
           json_extract_string(x, '$.surface_water') AS surface_water,
           from_json(json_extract(x, '$.residents'), '["VARCHAR"]') AS residents,
           from_json(json_extract(x, '$.films'), '["VARCHAR"]') AS films,
           json_extract_string(x, '$.url') AS url
    FROM entities
  ), keyed AS (
    SELECT * FROM flat WHERE id IS NOT NULL
  ), rejected AS (
    SELECT DISTINCT last_updated FROM keyed GROUP BY last_updated, id HAVING count(*) > 1
  )
  SELECT *, last_updated_ts AS date_ref_carga, (SELECT timezone('UTC', max(landed_at)) FROM catalog_files) AS processed_at
  FROM keyed
  WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) = 1
), species AS (
  WITH files AS (
    SELECT DISTINCT source_file, content FROM catalog_files
  ), envelopes AS (
    SELECT source_file,
           unnest(from_json(content, '[{"type": "VARCHAR", "data": ["JSON"], "ttl": "BIGINT", "version": "DOUBLE", "last_updated": "DOUBLE"}]')) AS e
    FROM files
  ), entities AS (
    SELECT e.last_updated AS last_updated, make_timestamp(CAST(round(e.last_updated * 1000000) AS BIGINT)) AS last_updated_ts, unnest(e.data) AS x
    FROM envelopes
    WHERE e.type = 'species'
  ), flat AS (
    SELECT DISTINCT last_updated, last_updated_ts,
           json_extract_string(x, '$.id') AS id,
           json_extract_string(x, '$.name') AS name,
           json_extract_string(x, '$.classification') AS classification,
           json_extract_string(x, '$.eye_colors') AS eye_colors,
           json_extract_string(x, '$.hair_colors') AS hair_colors,
           from_json(json_extract(x, '$.people'), '["VARCHAR"]') AS people,
           from_json(json_extract(x, '$.films'), '["VARCHAR"]') AS films,
           json_extract_string(x, '$.url') AS url
    FROM entities
  ), keyed AS (
    SELECT * FROM flat WHERE id IS NOT NULL
  ), rejected AS (
    SELECT DISTINCT last_updated FROM keyed GROUP BY last_updated, id HAVING count(*) > 1
  )
  SELECT *, last_updated_ts AS date_ref_carga, (SELECT timezone('UTC', max(landed_at)) FROM catalog_files) AS processed_at
  FROM keyed
  WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) = 1
), vehicles AS (
  WITH files AS (
    SELECT DISTINCT source_file, content FROM catalog_files
  ), envelopes AS (
    SELECT source_file,
           unnest(from_json(content, '[{"type": "VARCHAR", "data": ["JSON"], "ttl": "BIGINT", "version": "DOUBLE", "last_updated": "DOUBLE"}]')) AS e
    FROM files
  ), entities AS (
    SELECT e.last_updated AS last_updated, make_timestamp(CAST(round(e.last_updated * 1000000) AS BIGINT)) AS last_updated_ts, unnest(e.data) AS x
    FROM envelopes
    WHERE e.type = 'vehicles'
  ), flat AS (
    SELECT DISTINCT last_updated, last_updated_ts,
           json_extract_string(x, '$.id') AS id,
           json_extract_string(x, '$.name') AS name,
           json_extract_string(x, '$.description') AS description,
           json_extract_string(x, '$.vehicle_class') AS vehicle_class,
           json_extract_string(x, '$.length') AS length,
           json_extract_string(x, '$.pilot') AS pilot,
           from_json(json_extract(x, '$.films'), '["VARCHAR"]') AS films,
           json_extract_string(x, '$.url') AS url
    FROM entities
  ), keyed AS (
    SELECT * FROM flat WHERE id IS NOT NULL
  ), rejected AS (
    SELECT DISTINCT last_updated FROM keyed GROUP BY last_updated, id HAVING count(*) > 1
  )
  SELECT *, last_updated_ts AS date_ref_carga, (SELECT timezone('UTC', max(landed_at)) FROM catalog_files) AS processed_at
  FROM keyed
  WHERE last_updated NOT IN (SELECT last_updated FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) = 1
), entities AS (
  SELECT 'films' AS type, id, title AS name, url FROM films
  UNION ALL SELECT 'people' AS type, id, name AS name, url FROM people
  UNION ALL SELECT 'locations' AS type, id, name AS name, url FROM locations
  UNION ALL SELECT 'species' AS type, id, name AS name, url FROM species
  UNION ALL SELECT 'vehicles' AS type, id, name AS name, url FROM vehicles
), all_links(from_type, from_id, from_name, from_url, field, link) AS (
  SELECT 'films', id, title, url, 'people', unnest(people) FROM films
  UNION ALL SELECT 'films', id, title, url, 'species', unnest(species) FROM films
  UNION ALL SELECT 'films', id, title, url, 'locations', unnest(locations) FROM films
  UNION ALL SELECT 'films', id, title, url, 'vehicles', unnest(vehicles) FROM films
  UNION ALL SELECT 'people', id, name, url, 'films', unnest(films) FROM people
  UNION ALL SELECT 'people', id, name, url, 'species', species FROM people
  UNION ALL SELECT 'locations', id, name, url, 'residents', unnest(residents) FROM locations
  UNION ALL SELECT 'locations', id, name, url, 'films', unnest(films) FROM locations
  UNION ALL SELECT 'species', id, name, url, 'people', unnest(people) FROM species
  UNION ALL SELECT 'species', id, name, url, 'films', unnest(films) FROM species
  UNION ALL SELECT 'vehicles', id, name, url, 'pilot', pilot FROM vehicles
  UNION ALL SELECT 'vehicles', id, name, url, 'films', unnest(films) FROM vehicles
), links AS (
  SELECT DISTINCT * FROM all_links WHERE link <> ''
)
SELECT l.from_type, l.from_id, l.from_name, l.field, l.link, t.type AS to_type, t.id AS to_id, t.name AS to_name,
       CASE WHEN t.id IS NOT NULL THEN EXISTS (SELECT 1 FROM links b WHERE b.from_type = t.type AND b.from_id = t.id AND b.link = l.from_url) END AS mutual
FROM links l LEFT JOIN entities t ON t.url = l.link
