-- Silver sellers: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  seller_id AS seller_id,
  seller_zip_code_prefix AS seller_zip_code_prefix,
  seller_city AS seller_city,
  seller_state AS seller_state
FROM mkt_sellers
