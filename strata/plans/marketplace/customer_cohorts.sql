-- Of the people who first bought in a month, how many bought again in later months.
WITH typed_orders AS (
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
), orders_once AS (
  SELECT DISTINCT * FROM typed_orders
), orders_kept AS (
  SELECT * FROM orders_once WHERE order_purchase_timestamp IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM orders_once GROUP BY order_id HAVING count(*) > 1)
), purchases AS (
  SELECT o.order_id, c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM orders_kept o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM mkt_customers) c ON c.customer_id = o.customer_id
), firsts AS (
  SELECT person, min(month) AS cohort FROM purchases GROUP BY person
)
SELECT f.cohort, CAST(date_diff('month', f.cohort, p.month) AS INTEGER) AS months_since, any_value(s.people) AS cohort_size,
       count(DISTINCT p.person) AS buyers, count(DISTINCT p.order_id) AS orders, 100.0::DOUBLE * count(DISTINCT p.person) / any_value(s.people) AS retention
FROM purchases p JOIN firsts f ON f.person = p.person JOIN (SELECT cohort, count(*) AS people FROM firsts GROUP BY cohort) s ON s.cohort = f.cohort
GROUP BY f.cohort, p.month
