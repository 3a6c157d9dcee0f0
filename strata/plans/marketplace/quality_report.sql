-- Per column of each typed marketplace table: rows, NULLs and distinct non-NULL values.
WITH mkt_orders_typed AS (
  SELECT
    order_id AS order_id,
    customer_id AS customer_id,
    order_status AS order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
  FROM mkt_orders
),
mkt_order_items_typed AS (
  SELECT
    order_id AS order_id,
    order_item_id AS order_item_id,
    product_id AS product_id,
    seller_id AS seller_id,
    shipping_limit_date AS shipping_limit_date,
    price AS price,
    freight_value AS freight_value
  FROM mkt_order_items
),
mkt_payments_typed AS (
  SELECT
    order_id AS order_id,
    CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential,
    payment_type AS payment_type,
    CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(payment_value, '[0-9]{1,6}(\.[0-9]{1,4})?') THEN TRY_CAST(payment_value AS DECIMAL(10,4)) END AS payment_value
  FROM mkt_payments
),
mkt_reviews_typed AS (
  SELECT
    review_id AS review_id,
    order_id AS order_id,
    CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score,
    review_comment_title AS review_comment_title,
    review_comment_message AS review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
  FROM mkt_reviews
),
mkt_customers_typed AS (
  SELECT
    customer_id AS customer_id,
    customer_unique_id AS customer_unique_id,
    customer_zip_code_prefix AS customer_zip_code_prefix,
    customer_city AS customer_city,
    customer_state AS customer_state
  FROM mkt_customers
),
mkt_geolocation_typed AS (
  SELECT
    geolocation_zip_code_prefix AS geolocation_zip_code_prefix,
    CASE WHEN regexp_full_match(geolocation_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS geolocation_lat,
    CASE WHEN regexp_full_match(geolocation_lng, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS geolocation_lng,
    geolocation_city AS geolocation_city,
    geolocation_state AS geolocation_state
  FROM mkt_geolocation
),
mkt_sellers_typed AS (
  SELECT
    seller_id AS seller_id,
    seller_zip_code_prefix AS seller_zip_code_prefix,
    seller_city AS seller_city,
    seller_state AS seller_state
  FROM mkt_sellers
),
mkt_products_typed AS (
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
),
mkt_category_names_typed AS (
  SELECT
    product_category_name AS product_category_name,
    product_category_name_english AS product_category_name_english
  FROM mkt_category_names
)
SELECT 'mkt_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) - count(order_status) AS nulls, count(DISTINCT order_status) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows, count(*) - count(order_purchase_timestamp) AS nulls, count(DISTINCT order_purchase_timestamp) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows, count(*) - count(order_approved_at) AS nulls, count(DISTINCT order_approved_at) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows, count(*) - count(order_delivered_carrier_date) AS nulls, count(DISTINCT order_delivered_carrier_date) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows, count(*) - count(order_delivered_customer_date) AS nulls, count(DISTINCT order_delivered_customer_date) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows, count(*) - count(order_estimated_delivery_date) AS nulls, count(DISTINCT order_estimated_delivery_date) AS distinct_values
FROM mkt_orders_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows, count(*) - count(order_item_id) AS nulls, count(DISTINCT order_item_id) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows, count(*) - count(seller_id) AS nulls, count(DISTINCT seller_id) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows, count(*) - count(shipping_limit_date) AS nulls, count(DISTINCT shipping_limit_date) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls, count(DISTINCT price) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows, count(*) - count(freight_value) AS nulls, count(DISTINCT freight_value) AS distinct_values
FROM mkt_order_items_typed
UNION ALL
SELECT 'mkt_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values
FROM mkt_payments_typed
UNION ALL
SELECT 'mkt_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows, count(*) - count(payment_sequential) AS nulls, count(DISTINCT payment_sequential) AS distinct_values
FROM mkt_payments_typed
UNION ALL
SELECT 'mkt_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows, count(*) - count(payment_type) AS nulls, count(DISTINCT payment_type) AS distinct_values
FROM mkt_payments_typed
UNION ALL
SELECT 'mkt_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows, count(*) - count(payment_installments) AS nulls, count(DISTINCT payment_installments) AS distinct_values
FROM mkt_payments_typed
UNION ALL
SELECT 'mkt_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows, count(*) - count(payment_value) AS nulls, count(DISTINCT payment_value) AS distinct_values
FROM mkt_payments_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows, count(*) - count(review_id) AS nulls, count(DISTINCT review_id) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'review_score' AS column_name, count(*) AS rows, count(*) - count(review_score) AS nulls, count(DISTINCT review_score) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS rows, count(*) - count(review_comment_title) AS nulls, count(DISTINCT review_comment_title) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS rows, count(*) - count(review_comment_message) AS nulls, count(DISTINCT review_comment_message) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS rows, count(*) - count(review_creation_date) AS nulls, count(DISTINCT review_creation_date) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS rows, count(*) - count(review_answer_timestamp) AS nulls, count(DISTINCT review_answer_timestamp) AS distinct_values
FROM mkt_reviews_typed
UNION ALL
SELECT 'mkt_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values
FROM mkt_customers_typed
UNION ALL
SELECT 'mkt_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows, count(*) - count(customer_unique_id) AS nulls, count(DISTINCT customer_unique_id) AS distinct_values
FROM mkt_customers_typed
UNION ALL
SELECT 'mkt_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows, count(*) - count(customer_zip_code_prefix) AS nulls, count(DISTINCT customer_zip_code_prefix) AS distinct_values
FROM mkt_customers_typed
UNION ALL
SELECT 'mkt_customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows, count(*) - count(customer_city) AS nulls, count(DISTINCT customer_city) AS distinct_values
FROM mkt_customers_typed
UNION ALL
SELECT 'mkt_customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows, count(*) - count(customer_state) AS nulls, count(DISTINCT customer_state) AS distinct_values
FROM mkt_customers_typed
UNION ALL
SELECT 'mkt_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS rows, count(*) - count(geolocation_zip_code_prefix) AS nulls, count(DISTINCT geolocation_zip_code_prefix) AS distinct_values
FROM mkt_geolocation_typed
UNION ALL
SELECT 'mkt_geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS rows, count(*) - count(geolocation_lat) AS nulls, count(DISTINCT geolocation_lat) AS distinct_values
FROM mkt_geolocation_typed
UNION ALL
SELECT 'mkt_geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS rows, count(*) - count(geolocation_lng) AS nulls, count(DISTINCT geolocation_lng) AS distinct_values
FROM mkt_geolocation_typed
UNION ALL
SELECT 'mkt_geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS rows, count(*) - count(geolocation_city) AS nulls, count(DISTINCT geolocation_city) AS distinct_values
FROM mkt_geolocation_typed
UNION ALL
SELECT 'mkt_geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS rows, count(*) - count(geolocation_state) AS nulls, count(DISTINCT geolocation_state) AS distinct_values
FROM mkt_geolocation_typed
UNION ALL
SELECT 'mkt_sellers' AS table_name, 'seller_id' AS column_name, count(*) AS rows, count(*) - count(seller_id) AS nulls, count(DISTINCT seller_id) AS distinct_values
FROM mkt_sellers_typed
UNION ALL
SELECT 'mkt_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS rows, count(*) - count(seller_zip_code_prefix) AS nulls, count(DISTINCT seller_zip_code_prefix) AS distinct_values
FROM mkt_sellers_typed
UNION ALL
SELECT 'mkt_sellers' AS table_name, 'seller_city' AS column_name, count(*) AS rows, count(*) - count(seller_city) AS nulls, count(DISTINCT seller_city) AS distinct_values
FROM mkt_sellers_typed
UNION ALL
SELECT 'mkt_sellers' AS table_name, 'seller_state' AS column_name, count(*) AS rows, count(*) - count(seller_state) AS nulls, count(DISTINCT seller_state) AS distinct_values
FROM mkt_sellers_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows, count(*) - count(product_category_name) AS nulls, count(DISTINCT product_category_name) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS rows, count(*) - count(product_name_lenght) AS nulls, count(DISTINCT product_name_lenght) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS rows, count(*) - count(product_description_lenght) AS nulls, count(DISTINCT product_description_lenght) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS rows, count(*) - count(product_photos_qty) AS nulls, count(DISTINCT product_photos_qty) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows, count(*) - count(product_weight_g) AS nulls, count(DISTINCT product_weight_g) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_length_cm' AS column_name, count(*) AS rows, count(*) - count(product_length_cm) AS nulls, count(DISTINCT product_length_cm) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_height_cm' AS column_name, count(*) AS rows, count(*) - count(product_height_cm) AS nulls, count(DISTINCT product_height_cm) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_products' AS table_name, 'product_width_cm' AS column_name, count(*) AS rows, count(*) - count(product_width_cm) AS nulls, count(DISTINCT product_width_cm) AS distinct_values
FROM mkt_products_typed
UNION ALL
SELECT 'mkt_category_names' AS table_name, 'product_category_name' AS column_name, count(*) AS rows, count(*) - count(product_category_name) AS nulls, count(DISTINCT product_category_name) AS distinct_values
FROM mkt_category_names_typed
UNION ALL
SELECT 'mkt_category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) AS rows, count(*) - count(product_category_name_english) AS nulls, count(DISTINCT product_category_name_english) AS distinct_values
FROM mkt_category_names_typed
