-- Delivered orders per punctuality band (delivered minus estimated UTC dates),
-- with each band's share of all counted orders, rounded half-up to 2 places.
WITH orders AS (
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
), delayed AS (
  SELECT order_status,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
  FROM orders
), counted AS (
  SELECT CASE WHEN d <= -13 THEN 'E | EXCELENTE' WHEN d <= -6 THEN 'O | OTIMO' WHEN d <= 0 THEN 'B | BOM' WHEN d <= 3 THEN 'T | TOLERAVEL' WHEN d <= 7 THEN 'R | RUIM' WHEN d <= 14 THEN 'G | GRAVE' WHEN d <= 28 THEN 'P | PESSIMO' WHEN d IS NOT NULL THEN 'U | URGENTE' END AS sigla
  FROM delayed
  WHERE d IS NOT NULL AND order_status = 'delivered'
), grouped AS (
  SELECT sigla, count(*) AS n, sum(count(*)) OVER () AS t FROM counted GROUP BY sigla
)
SELECT sigla,
       CAST(n AS INTEGER) AS ordens,
       CAST(((n * 20000 + t) // (2 * t)) / 100.0 AS DECIMAL(5,2)) AS porcentagem,
       (SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders) AS date_ref_carga
FROM grouped
