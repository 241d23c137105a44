WITH items AS (
    SELECT coalesce(country, 'unknown') AS country, unnest(line_items) AS item
    FROM stored_orders
    WHERE status IN ('paid', 'shipped')
), totals AS (
    SELECT country, count(*) AS n_lines, count(item.price) AS n,
        coalesce(sum(CAST(item.price AS DECIMAL(24, 2)) * item.qty), 0) AS revenue,
        max(CAST(item.price AS DECIMAL(24, 2)) * item.qty) AS max_line
    FROM items
    WHERE item.qty > 0
    GROUP BY country
)
SELECT country, n_lines, revenue, CAST(max_line AS DECIMAL(38, 2)) AS max_line,
    -- The mean, rounded half away from zero to ten places in integer arithmetic.
    CAST(sign(revenue) * (
        (CAST(abs(revenue) * 100 AS HUGEINT) * 200000000 + n) // nullif(2 * n, 0)
    ) AS DECIMAL(38, 0)) * 0.0000000001 AS avg_line
FROM totals
