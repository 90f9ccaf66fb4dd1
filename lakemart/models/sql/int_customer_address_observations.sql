-- The address used at each purchase.
SELECT customer_unique_id, customer_id, zip_code_prefix, city, state, purchased_at AS observed_at
FROM orders_with_buyer
