-- Current films: per id, its row from the newest accepted snapshot listing it.
-- Entities with a NULL id are dropped; a snapshot giving one id two different
-- rows is rejected whole. processed_at is the newest landing time.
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
