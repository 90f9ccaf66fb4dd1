"""The order-event stream: validation, exactly-once storage, order state and watermarked daily totals."""
