-- Each milestone that an exported order has reached.
SELECT order_id, event_type, event_time
FROM stg_orders UNPIVOT (event_time FOR event_type IN (
    purchased_at AS order_purchased, approved_at AS order_approved,
    delivered_to_carrier_at AS order_shipped, delivered_to_customer_at AS order_delivered
))
