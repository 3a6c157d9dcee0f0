-- Order ids carried by more than one row of the orders export.
SELECT order_id, count(*) AS occurrences
FROM mkt_orders
GROUP BY order_id
HAVING count(*) > 1
