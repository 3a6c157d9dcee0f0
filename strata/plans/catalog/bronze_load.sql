-- One row per envelope of every distinct landed catalog file.
WITH files AS (
  SELECT DISTINCT source_file, content FROM catalog_files
), envelopes AS (
  SELECT source_file,
         unnest(from_json(content, '[{"type": "VARCHAR", "data": ["JSON"], "ttl": "BIGINT", "version": "DOUBLE", "last_updated": "DOUBLE"}]')) AS e
  FROM files
)
SELECT source_file, e.type AS type, e.ttl AS ttl, e.version AS version, e.last_updated AS last_updated,
       make_timestamp(CAST(round(e.last_updated * 1000000) AS BIGINT)) AS last_updated_ts,
       CAST(len(e.data) AS INTEGER) AS records
FROM envelopes
