-- Silver customers: the export's rows typed by their declaration; text that
-- does not fit the declared type becomes NULL.
SELECT
  customer_id AS customer_id,
  customer_unique_id AS customer_unique_id,
  customer_zip_code_prefix AS customer_zip_code_prefix,
  customer_city AS customer_city,
  customer_state AS customer_state
FROM mkt_customers
