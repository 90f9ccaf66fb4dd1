-- Typed payments.
SELECT
    order_id,
    try_cast(try_cast(regexp_extract(trim(payment_sequential, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS payment_seq,
    lower(trim(payment_type, ' ')) AS payment_type,
    try_cast(try_cast(regexp_extract(trim(payment_installments, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS payment_installments,
    try_cast(regexp_extract(trim(payment_value, ' '), '^[-+.\deE]+$') AS DECIMAL(12, 2)) AS payment_value
FROM src_order_payments
