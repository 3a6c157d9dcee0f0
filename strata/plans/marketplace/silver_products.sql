-- Silver products: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  product_id AS product_id,
  product_category_name AS product_category_name,
  CASE WHEN regexp_full_match(product_name_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_name_lenght AS INTEGER) END AS product_name_lenght,
  CASE WHEN regexp_full_match(product_description_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_description_lenght AS INTEGER) END AS product_description_lenght,
  product_photos_qty AS product_photos_qty,
  CASE WHEN regexp_full_match(product_weight_g, '[+-]?[0-9]+') THEN TRY_CAST(product_weight_g AS INTEGER) END AS product_weight_g,
  CASE WHEN regexp_full_match(product_length_cm, '[+-]?[0-9]+') THEN TRY_CAST(product_length_cm AS INTEGER) END AS product_length_cm,
  CASE WHEN regexp_full_match(product_height_cm, '[+-]?[0-9]+') THEN TRY_CAST(product_height_cm AS INTEGER) END AS product_height_cm,
  CASE WHEN regexp_full_match(product_width_cm, '[+-]?[0-9]+') THEN TRY_CAST(product_width_cm AS INTEGER) END AS product_width_cm
FROM mkt_products
