WITH o AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos,
        CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(amount AS DECIMAL(18, 4)) END AS exact_amount
    FROM feed_orders
), c AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM feed_customers
), checked AS (
    SELECT pos, exact_amount, customer_name,
        CASE WHEN regexp_full_match(order_no, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND TRY_CAST(order_no AS DECIMAL(38, 18)) % 1 = 0
            THEN TRY_CAST(TRY_CAST(order_no AS DECIMAL(38, 18)) AS BIGINT) END AS exact_no,
        exact_amount IS NULL OR (order_no IS NOT NULL AND exact_no IS NULL) AS kept,
        {
            order_no: order_no, amount: amount, status: c.status, active: c.active,
            customer_name: customer_name, country: country
        } AS merged
    FROM o JOIN c USING (pos)
    WHERE exact_amount IS NULL OR exact_amount > 100
)
SELECT pos, kept,
    CASE WHEN NOT kept THEN exact_no END AS order_no,
    CASE WHEN NOT kept THEN exact_amount END AS amount,
    CASE WHEN NOT kept THEN customer_name END AS customer,
    CASE WHEN kept THEN merged END AS raw
FROM checked
