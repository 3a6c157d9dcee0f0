-- Landed catalog files whose text is not a JSON array of envelopes that each
-- have a type and a data list, or that hold an envelope of an unknown type.
WITH files AS (
  SELECT DISTINCT source_file, content FROM catalog_files
), parsed AS (
  SELECT source_file,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
              THEN from_json(content, '[{"type": "VARCHAR", "data": ["JSON"]}]') END AS envs
  FROM files
)
SELECT source_file,
       CASE WHEN envs IS NULL OR len(envs) = 0
                 OR len(list_filter(envs, lambda e: e.type IS NULL OR e.data IS NULL)) > 0
            THEN 'not a JSON array of envelopes with type and data'
            ELSE 'an envelope of an unknown type' END AS reason
FROM parsed
WHERE envs IS NULL
   OR len(envs) = 0
   OR len(list_filter(envs, lambda e: e.type IS NULL OR e.data IS NULL)) > 0
   OR len(list_filter(envs, lambda e: e.type NOT IN ('films', 'people', 'locations', 'species', 'vehicles'))) > 0
