-- Silver category_names: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  product_category_name AS product_category_name,
  product_category_name_english AS product_category_name_english
FROM mkt_category_names
