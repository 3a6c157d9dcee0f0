-- The first load day's distinct records merged with the last day's by id: the
-- last day's rows, plus first-day rows whose id the last day lacks.
WITH days AS (
  SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS d FROM brewery_pages
), first_day AS (
  SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street FROM days WHERE d = (SELECT min(d) FROM days)
), last_day AS (
  SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street FROM days WHERE d = (SELECT max(d) FROM days)
)
SELECT * FROM last_day
UNION ALL
SELECT * FROM first_day
WHERE id IS NULL OR id NOT IN (SELECT id FROM last_day WHERE id IS NOT NULL)
