-- Per seller: payment total over (item, payment) pairs, banded item rows and
-- the band mix '[L(p%), ...]' by share descending, then label ascending.
WITH orders AS (
  SELECT DISTINCT
    order_id AS order_id,
    customer_id AS customer_id,
    order_status AS order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
  FROM mkt_orders
), labelled AS (
  SELECT order_id, CASE WHEN d <= -13 THEN 'E | EXCELENTE' WHEN d <= -6 THEN 'O | OTIMO' WHEN d <= 0 THEN 'B | BOM' WHEN d <= 3 THEN 'T | TOLERAVEL' WHEN d <= 7 THEN 'R | RUIM' WHEN d <= 14 THEN 'G | GRAVE' WHEN d <= 28 THEN 'P | PESSIMO' WHEN d IS NOT NULL THEN 'U | URGENTE' END AS label
  FROM (SELECT order_id,
               date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
        FROM orders)
  WHERE d IS NOT NULL
), mix AS (
  SELECT i.seller_id, l.label, count(*) AS n
  FROM mkt_order_items i JOIN labelled l ON i.order_id = l.order_id
  GROUP BY i.seller_id, l.label
), shares AS (
  SELECT seller_id, label, n, (n * 20000 + tot) // (2 * tot) AS h
  FROM (SELECT *, sum(n) OVER (PARTITION BY seller_id) AS tot FROM mix)
), summary AS (
  SELECT seller_id,
         '[' || string_agg(label || '(' || CAST(CAST(h AS DOUBLE) / 100 AS VARCHAR) || '%)', ', ' ORDER BY h DESC, label ASC) || ']' AS resumo,
         sum(n) AS pedidos
  FROM shares GROUP BY seller_id
), payments AS (
  SELECT order_id, CASE WHEN regexp_full_match(payment_value, '[0-9]{1,6}(\.[0-9]{1,4})?') THEN TRY_CAST(payment_value AS DECIMAL(10,4)) END AS v FROM mkt_payments
), totals AS (
  SELECT i.seller_id, sum(p.v) AS total
  FROM mkt_order_items i JOIN payments p ON i.order_id = p.order_id
  WHERE p.v IS NOT NULL
  GROUP BY i.seller_id
), sellers AS (
  SELECT DISTINCT seller_id, seller_city, seller_state FROM mkt_sellers
)
SELECT s.seller_id AS id_vendedor,
       s.seller_city AS cidade,
       s.seller_state AS estado,
       CAST(t.total AS DOUBLE) AS total,
       CAST(m.pedidos AS INTEGER) AS pedidos,
       coalesce(m.resumo, 'Nao localizado') AS resumo_entregas,
       (SELECT max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) FROM mkt_orders) AS date_ref_carga
FROM sellers s
JOIN totals t ON s.seller_id = t.seller_id
LEFT JOIN summary m ON s.seller_id = m.seller_id
