-- Load days that give one id two different records, with the number of such ids.
WITH raw AS (
  SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
         country, longitude, latitude, phone, website_url, state, street,
         CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS load_date
  FROM brewery_pages
)
SELECT load_date, count(*) AS conflicting_keys
FROM (SELECT load_date, id FROM raw WHERE id IS NOT NULL AND load_date IS NOT NULL GROUP BY load_date, id HAVING count(*) > 1)
GROUP BY load_date
