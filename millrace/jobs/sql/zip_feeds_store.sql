WITH o AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM feed_orders
), c AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM feed_customers
)
SELECT pos, o.order_no, o.amount, c.status, c.active, c.customer_name, c.country
FROM o JOIN c USING (pos)
WHERE (SELECT count(*) FROM o) = (SELECT count(*) FROM c)
