-- Persons tied together by review ids, by transitive closure.
WITH RECURSIVE
ties AS (
    SELECT DISTINCT review_id, customer_unique_id AS person FROM src_order_reviews JOIN orders_with_buyer USING (order_id)
),
links AS (
    SELECT DISTINCT a.person, b.person AS other FROM ties AS a JOIN ties AS b USING (review_id) WHERE a.person <> b.person
),
reachable AS (
    SELECT person, other FROM links
    UNION
    SELECT reachable.person, links.other FROM reachable JOIN links ON links.person = reachable.other
)
SELECT person AS customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY person
