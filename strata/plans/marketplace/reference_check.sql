-- Rows of each child table whose value is missing from the table it points to.
SELECT 'mkt_order_items' AS child_table, 'order_id' AS child_column, 'mkt_orders' AS parent_table, count(*) AS rows, count(*) FILTER (order_id IS NULL) AS nulls,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)) AS orphans,
       count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)) AS orphan_values
FROM mkt_order_items
UNION ALL
SELECT 'mkt_payments' AS child_table, 'order_id' AS child_column, 'mkt_orders' AS parent_table, count(*) AS rows, count(*) FILTER (order_id IS NULL) AS nulls,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)) AS orphans,
       count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)) AS orphan_values
FROM mkt_payments
UNION ALL
SELECT 'mkt_reviews' AS child_table, 'order_id' AS child_column, 'mkt_orders' AS parent_table, count(*) AS rows, count(*) FILTER (order_id IS NULL) AS nulls,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)) AS orphans,
       count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)) AS orphan_values
FROM mkt_reviews
UNION ALL
SELECT 'mkt_orders' AS child_table, 'customer_id' AS child_column, 'mkt_customers' AS parent_table, count(*) AS rows, count(*) FILTER (customer_id IS NULL) AS nulls,
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM mkt_customers WHERE customer_id IS NOT NULL)) AS orphans,
       count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM mkt_customers WHERE customer_id IS NOT NULL)) AS orphan_values
FROM mkt_orders
UNION ALL
SELECT 'mkt_order_items' AS child_table, 'product_id' AS child_column, 'mkt_products' AS parent_table, count(*) AS rows, count(*) FILTER (product_id IS NULL) AS nulls,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM mkt_products WHERE product_id IS NOT NULL)) AS orphans,
       count(DISTINCT product_id) FILTER (product_id NOT IN (SELECT product_id FROM mkt_products WHERE product_id IS NOT NULL)) AS orphan_values
FROM mkt_order_items
UNION ALL
SELECT 'mkt_order_items' AS child_table, 'seller_id' AS child_column, 'mkt_sellers' AS parent_table, count(*) AS rows, count(*) FILTER (seller_id IS NULL) AS nulls,
       count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM mkt_sellers WHERE seller_id IS NOT NULL)) AS orphans,
       count(DISTINCT seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM mkt_sellers WHERE seller_id IS NOT NULL)) AS orphan_values
FROM mkt_order_items
UNION ALL
SELECT 'mkt_products' AS child_table, 'product_category_name' AS child_column, 'mkt_category_names' AS parent_table, count(*) AS rows, count(*) FILTER (product_category_name IS NULL) AS nulls,
       count(*) FILTER (product_category_name NOT IN (SELECT product_category_name FROM mkt_category_names WHERE product_category_name IS NOT NULL)) AS orphans,
       count(DISTINCT product_category_name) FILTER (product_category_name NOT IN (SELECT product_category_name FROM mkt_category_names WHERE product_category_name IS NOT NULL)) AS orphan_values
FROM mkt_products
UNION ALL
SELECT 'mkt_customers' AS child_table, 'customer_zip_code_prefix' AS child_column, 'mkt_geolocation' AS parent_table, count(*) AS rows, count(*) FILTER (customer_zip_code_prefix IS NULL) AS nulls,
       count(*) FILTER (customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM mkt_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphans,
       count(DISTINCT customer_zip_code_prefix) FILTER (customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM mkt_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_values
FROM mkt_customers
UNION ALL
SELECT 'mkt_sellers' AS child_table, 'seller_zip_code_prefix' AS child_column, 'mkt_geolocation' AS parent_table, count(*) AS rows, count(*) FILTER (seller_zip_code_prefix IS NULL) AS nulls,
       count(*) FILTER (seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM mkt_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphans,
       count(DISTINCT seller_zip_code_prefix) FILTER (seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM mkt_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_values
FROM mkt_sellers
