-- The newest system_pricing_plan snapshot flattened into distinct typed rows.
WITH entries AS (
  SELECT last_updated, unnest(struct_extract(data, 'plans')) AS e
  FROM bike_feed_files
  WHERE type = 'system_pricing_plan'
    AND last_updated = (SELECT max(last_updated) FROM bike_feed_files WHERE type = 'system_pricing_plan')
), flat AS (
  SELECT DISTINCT
    struct_extract(e, 'currency') AS currency,
    struct_extract(e, 'description') AS description,
    struct_extract(e, 'name') AS name,
    struct_extract(e, 'price') AS price,
    struct_extract(e, 'plan_id') AS plan_id,
    struct_extract(e, 'is_taxable') AS is_taxable,
    CASE WHEN struct_extract(e, 'per_min_pricing') IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(struct_extract(e, 'per_min_pricing'), lambda x: CASE WHEN x IS NULL THEN 'null' ELSE '{' || coalesce(CAST(struct_extract(x, 'interval') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(x, 'rate') AS VARCHAR), 'null') || ', ' || coalesce(CAST(struct_extract(x, 'start') AS VARCHAR), 'null') || '}' END), ', ') || ']' END AS per_min_pricing,
    last_updated AS last_updated
  FROM entries
)
SELECT * FROM flat
