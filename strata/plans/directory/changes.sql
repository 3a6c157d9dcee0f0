-- Per accepted load day: ids added, removed, changed and unchanged against the
-- previous accepted day.
WITH raw AS (
  SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS load_date
  FROM brewery_pages
  WHERE CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END IS NOT NULL
), rejected AS (
  SELECT DISTINCT load_date FROM raw WHERE id IS NOT NULL GROUP BY load_date, id HAVING count(*) > 1
), history AS (
  SELECT
    id,
    regexp_replace(trim(array_to_string(list_transform(string_split(lower(name), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')), ' +', ' ', 'g') AS name,
    lower(trim(brewery_type)) AS brewery_type,
    regexp_replace(trim(array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')), ' +', ' ', 'g') AS city,
    postal_code,
    regexp_replace(trim(array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')), ' +', ' ', 'g') AS country,
    CASE WHEN abs(CASE WHEN regexp_full_match(replace(trim(longitude), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(longitude), ',', '.') AS DOUBLE) END) > 180 THEN 0.0 ELSE CASE WHEN regexp_full_match(replace(trim(longitude), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(longitude), ',', '.') AS DOUBLE) END END AS longitude,
    CASE WHEN abs(CASE WHEN regexp_full_match(replace(trim(latitude), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(latitude), ',', '.') AS DOUBLE) END) > 90 THEN 0.0 ELSE CASE WHEN regexp_full_match(replace(trim(latitude), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(latitude), ',', '.') AS DOUBLE) END END AS latitude,
    phone,
    website_url,
    regexp_replace(trim(array_to_string(list_transform(string_split(lower(state), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')), ' +', ' ', 'g') AS state,
    regexp_replace(trim(array_to_string(list_transform(string_split(lower(street), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')), ' +', ' ', 'g') AS street,
    load_date AS date_ref_carga,
    coalesce(address_1 || ' | ', '') || coalesce(address_2, '') || coalesce(' | ' || address_3, '') AS address
  FROM raw
  WHERE load_date NOT IN (SELECT load_date FROM rejected)
)
, keyed AS (
  SELECT * FROM history WHERE id IS NOT NULL
), steps AS (
  SELECT d AS day, lag(d) OVER (ORDER BY d) AS previous FROM (SELECT DISTINCT date_ref_carga AS d FROM keyed)
), now AS (
  SELECT id, date_ref_carga AS day,
         struct_pack(name, brewery_type, city, postal_code, country, longitude, latitude, phone, website_url, state, street, address) AS v
  FROM keyed
), was AS (
  SELECT k.id, s.day,
         struct_pack(k.name, k.brewery_type, k.city, k.postal_code, k.country, k.longitude, k.latitude, k.phone, k.website_url, k.state, k.street, k.address) AS v
  FROM keyed k JOIN steps s ON k.date_ref_carga = s.previous
), pairs AS (
  SELECT coalesce(n.day, w.day) AS day,
         CASE WHEN w.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed'
              WHEN n.v IS DISTINCT FROM w.v THEN 'changed' ELSE 'unchanged' END AS kind
  FROM now n FULL OUTER JOIN was w ON n.id = w.id AND n.day = w.day
)
SELECT day AS load_date,
       count(*) FILTER (WHERE kind = 'added') AS added,
       count(*) FILTER (WHERE kind = 'removed') AS removed,
       count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM pairs GROUP BY day
