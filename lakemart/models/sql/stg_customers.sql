-- Customers with a cleaned address.
SELECT
    customer_id,
    customer_unique_id,
    lpad(trim(customer_zip_code_prefix, ' '), 5, '0') AS zip_code_prefix,
    lower(trim(customer_city, ' ')) AS city,
    upper(trim(customer_state, ' ')) AS state
FROM src_customers
