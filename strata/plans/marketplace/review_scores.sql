-- Per seller: reviews of orders holding its items, their mean score and the
-- number scored 1 or 2; repeated review rows count once.
WITH reviews AS (
  SELECT DISTINCT review_id, order_id,
         CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score
  FROM mkt_reviews
), seller_orders AS (
  SELECT DISTINCT seller_id, order_id FROM mkt_order_items
), pairs AS (
  SELECT s.seller_id, r.review_score FROM seller_orders s JOIN reviews r ON s.order_id = r.order_id
)
SELECT seller_id,
       count(*) AS reviews,
       CASE WHEN count(review_score) > 0 THEN CAST(sum(review_score) AS DOUBLE) / count(review_score) END AS mean_score,
       count(*) FILTER (WHERE review_score <= 2) AS low_scores
FROM pairs GROUP BY seller_id
