WITH o AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos,
        CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(amount AS DECIMAL(18, 4)) END AS exact_amount
    FROM feed_orders
), c AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM feed_customers
)
SELECT pos, o.order_no, o.exact_amount AS amount, o.status, o.active,
    concat(c.customer_name, ' / ', c.status) AS label,
    CASE WHEN o.active THEN c.active ELSE o.active END AS both_active
FROM o JOIN c USING (pos)
WHERE o.amount IS NULL OR o.exact_amount IS NOT NULL
