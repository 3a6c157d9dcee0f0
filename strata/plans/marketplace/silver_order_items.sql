-- Silver order_items: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  order_id AS order_id,
  order_item_id AS order_item_id,
  product_id AS product_id,
  seller_id AS seller_id,
  shipping_limit_date AS shipping_limit_date,
  price AS price,
  freight_value AS freight_value
FROM mkt_order_items
