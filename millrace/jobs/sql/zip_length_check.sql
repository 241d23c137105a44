WITH lengths AS (
    SELECT export_id,
        count(*) FILTER (feed = 1) AS n_orders,
        count(*) FILTER (feed = 2) AS n_customers,
        count(*) FILTER (feed = 3) AS n_scores,
        n_orders = n_customers AND n_orders = n_scores AS ok
    FROM (
        SELECT export_id, 1 AS feed FROM feed_orders
        UNION ALL SELECT export_id, 2 FROM feed_customers
        UNION ALL SELECT export_id, 3 FROM feed_scores
    )
    GROUP BY export_id
)
SELECT *,
    CASE WHEN NOT ok THEN printf(
        'inputs must have same length: input1=%d, input2=%d, input3=%d',
        n_orders, n_customers, n_scores
    ) END AS message
FROM lengths
