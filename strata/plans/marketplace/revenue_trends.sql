-- Monthly revenue per customer state, its change on the calendar month before and its running total.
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
), item_values AS (
  SELECT order_id, sum(CASE WHEN regexp_full_match(price, '[0-9]{1,6}(\.[0-9]{1,4})?') THEN TRY_CAST(price AS DECIMAL(10,4)) END) AS item_value
  FROM (SELECT DISTINCT * FROM mkt_order_items) GROUP BY order_id
), monthly AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
         count(*) AS orders, CAST(sum(v.item_value) AS DECIMAL(20,4)) AS revenue
  FROM orders_kept o JOIN item_values v ON v.order_id = o.order_id AND v.item_value IS NOT NULL
  LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM mkt_customers) c ON c.customer_id = o.customer_id
  GROUP BY ALL
)
SELECT m.month, m.customer_state, m.orders, m.revenue, CAST(m.revenue - p.revenue AS DECIMAL(20,4)) AS change,
       (SELECT CAST(sum(a.revenue) AS DECIMAL(20,4)) FROM monthly a WHERE a.customer_state IS NOT DISTINCT FROM m.customer_state AND a.month <= m.month) AS running_revenue
FROM monthly m LEFT JOIN monthly p ON p.customer_state IS NOT DISTINCT FROM m.customer_state AND p.month = m.month - INTERVAL 1 MONTH
