WITH lines AS (
    SELECT l_returnflag, l_linestatus, l_shipdate,
        TRY_CAST(
            TRY_CAST(CAST(COLUMNS('l_(quantity|extendedprice|discount)') AS VARCHAR) AS DECIMAL(38, 22))
            AS DECIMAL(18, 4)
        ) AS '\1'
    FROM lineitem
), totals AS (
    SELECT l_returnflag, l_linestatus, count(*) AS n_lines,
        sum(quantity) AS quantity,
        sum(CAST(extendedprice AS DECIMAL(19, 4)) * (1 - CAST(discount AS DECIMAL(19, 4)))) AS revenue,
        sum(extendedprice) AS gross,
        max(l_shipdate) AS latest
    FROM lines
    WHERE discount > 0.05 AND quantity < 24 AND l_returnflag IN ('R', 'A')
        AND extendedprice IS NOT NULL
    GROUP BY ALL
)
SELECT l_returnflag, l_linestatus, n_lines, quantity, revenue,
    -- The mean, rounded half away from zero to ten places in integer arithmetic.
    CAST(sign(gross) * (
        (CAST(abs(gross) * 10000 AS HUGEINT) * 2000000 + n_lines) // nullif(2 * n_lines, 0)
    ) AS DECIMAL(38, 0)) * 0.0000000001 AS avg_price,
    latest - to_microseconds(microsecond(latest) % 1000) AS last_shipped
FROM totals
