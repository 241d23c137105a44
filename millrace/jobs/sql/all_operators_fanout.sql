WITH outputs AS (
    SELECT 'map' AS task, total_spent AS amount FROM stored_orders
    UNION ALL SELECT 'zip', total_spent FROM stored_orders
    UNION ALL SELECT 'filter', total_spent FROM stored_orders WHERE active AND total_spent >= 100
    UNION ALL SELECT 'aggregate', sum(total_spent) FROM stored_orders GROUP BY active
    UNION ALL SELECT 'unnest', item.price FROM (SELECT unnest(line_items) AS item FROM stored_orders)
    UNION ALL (
        SELECT 'select', total_spent FROM stored_orders
        QUALIFY row_number() OVER (ORDER BY row_id) <= (SELECT count(*) FROM feed_orders)
    )
), tasks AS (
    SELECT unnest(['map', 'filter', 'aggregate', 'unnest', 'select', 'zip']) AS task
)
SELECT tasks.task, count(outputs.task) AS n_rows, coalesce(sum(amount), 0) AS amount
FROM tasks LEFT JOIN outputs ON tasks.task = outputs.task
GROUP BY tasks.task
