WITH o AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos,
        CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(amount AS DECIMAL(18, 4)) END AS exact_amount
    FROM feed_orders
), c AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM feed_customers
)
SELECT pos, c.customer_name AS customer, o.exact_amount AS amount
FROM o JOIN c USING (pos)
WHERE c.active
    AND (o.amount IS NULL OR o.exact_amount IS NOT NULL)
    AND (SELECT count(*) FROM o) = (SELECT count(*) FROM c)
