-- One row per landed export: its name, rows written and the load date text.
SELECT 'mkt_orders' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_orders
UNION ALL
SELECT 'mkt_order_items' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_order_items
UNION ALL
SELECT 'mkt_payments' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_payments
UNION ALL
SELECT 'mkt_reviews' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_reviews
UNION ALL
SELECT 'mkt_customers' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_customers
UNION ALL
SELECT 'mkt_geolocation' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_geolocation
UNION ALL
SELECT 'mkt_sellers' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_sellers
UNION ALL
SELECT 'mkt_products' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_products
UNION ALL
SELECT 'mkt_category_names' AS table_name, count(*) AS rows, strftime((SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders), '%Y-%m-%d') AS dat_ref_carga FROM mkt_category_names
