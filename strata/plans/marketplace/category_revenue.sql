-- Per product category (English name where translated): item rows, distinct
-- orders, and revenue and freight over the prices that parse as decimal(12,2).
WITH names AS (
  SELECT product_category_name, any_value(product_category_name_english) AS english
  FROM mkt_category_names GROUP BY product_category_name
), products AS (
  SELECT product_id, any_value(product_category_name) AS product_category_name
  FROM mkt_products GROUP BY product_id
), product_category AS (
  SELECT p.product_id, coalesce(n.english, p.product_category_name) AS category
  FROM products p LEFT JOIN names n ON p.product_category_name = n.product_category_name
), priced AS (
  SELECT i.order_id,
         CASE WHEN regexp_full_match(i.price, '[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(i.price AS DECIMAL(12,2)) END AS price,
         CASE WHEN regexp_full_match(i.freight_value, '[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(i.freight_value AS DECIMAL(12,2)) END AS freight,
         pc.category
  FROM mkt_order_items i LEFT JOIN product_category pc ON i.product_id = pc.product_id
)
SELECT category,
       count(*) AS items,
       count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(freight) AS DECIMAL(18,2)) AS freight
FROM priced
GROUP BY category
