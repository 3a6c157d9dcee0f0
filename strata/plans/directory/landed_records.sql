-- Every landed record with its load day, as read back from the dated JSON landing.
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS load_date FROM brewery_pages
