-- Countries of the current directory with their entry counts.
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
), current AS (
  SELECT * FROM history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_ref_carga DESC) = 1
  UNION ALL
  SELECT * FROM history WHERE id IS NULL
)
SELECT country, count(*) AS breweries FROM current GROUP BY country
