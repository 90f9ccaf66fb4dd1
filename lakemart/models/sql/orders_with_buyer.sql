-- The orders that have a customer row.
SELECT * FROM stg_orders JOIN stg_customers USING (customer_id)
