WITH totals AS (
    SELECT customer_id, total_spent > 100 AS big, count(*) AS n_orders,
        count(total_spent) AS n, coalesce(sum(total_spent), 0) AS spent,
        min(status) AS min_status, max(status) AS max_status, max(created_at) AS latest
    FROM stored_orders
    GROUP BY ALL
)
SELECT customer_id, big, n_orders,
    -- The mean, rounded half away from zero to ten places in integer arithmetic.
    CAST(sign(spent) * (
        (CAST(abs(spent) * 100 AS HUGEINT) * 200000000 + n) // nullif(2 * n, 0)
    ) AS DECIMAL(38, 0)) * 0.0000000001 AS avg_spent,
    min_status, max_status,
    latest - to_microseconds(microsecond(latest) % 1000) AS last_order_at,
    CAST(spent AS DOUBLE) AS total_float,
    CASE WHEN spent % 1 = 0 THEN CAST(spent AS BIGINT) END AS total_int
FROM totals
