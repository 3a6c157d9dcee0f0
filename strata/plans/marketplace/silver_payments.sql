-- Silver payments: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  order_id AS order_id,
  CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential,
  payment_type AS payment_type,
  CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments,
  CASE WHEN regexp_full_match(payment_value, '[0-9]{1,6}(\.[0-9]{1,4})?') THEN TRY_CAST(payment_value AS DECIMAL(10,4)) END AS payment_value
FROM mkt_payments
