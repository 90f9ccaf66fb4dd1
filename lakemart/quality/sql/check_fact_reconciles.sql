-- The line fact against the raw lines.
SELECT *, (raw_rows, raw_price_total) = (fact_rows, fact_price_total) AS passed
FROM (
    SELECT
        (SELECT count(*) FROM src_order_items) AS raw_rows,
        (SELECT ifnull(sum(item_price), 0)::DECIMAL(22, 2) FROM stg_order_items) AS raw_price_total,
        (SELECT count(*) FROM fct_order_items) AS fact_rows,
        (SELECT ifnull(sum(item_price), 0)::DECIMAL(22, 2) FROM fct_order_items) AS fact_price_total
)
