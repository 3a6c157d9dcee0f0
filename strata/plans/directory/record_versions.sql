-- Every state a record has had: a version starts on a day whose state the accepted day before does not have,
-- and ends on the first accepted day that does not have it.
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
), days AS (
  SELECT date_ref_carga AS day, row_number() OVER (ORDER BY date_ref_carga) AS n FROM (SELECT DISTINCT date_ref_carga FROM history)
), states AS (
  SELECT h.* EXCLUDE (date_ref_carga), (id, name, brewery_type, city, postal_code, country, longitude, latitude, phone, website_url, state, street, address)::VARCHAR AS state_text, d.n FROM history h JOIN days d ON h.date_ref_carga = d.day
), firsts AS (
  SELECT s.* FROM states s WHERE NOT EXISTS (SELECT 1 FROM states p WHERE p.state_text = s.state_text AND p.n = s.n - 1)
), lasts AS (
  SELECT s.state_text, s.n FROM states s WHERE NOT EXISTS (SELECT 1 FROM states p WHERE p.state_text = s.state_text AND p.n = s.n + 1)
), spans AS (
  SELECT f.*, (SELECT min(l.n) FROM lasts l WHERE l.state_text = f.state_text AND l.n >= f.n) AS last_n FROM firsts f
)
SELECT id, name, brewery_type, city, postal_code, country, longitude, latitude, phone, website_url, state, street, address, b.day AS valid_from, e.day AS valid_to
FROM spans s JOIN days b ON b.n = s.n LEFT JOIN days e ON e.n = s.last_n + 1
