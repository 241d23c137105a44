SELECT row_id,
    CASE WHEN active THEN trial ELSE active END AS and_flag,
    CASE WHEN NOT active THEN trial ELSE active END AS or_flag,
    NOT active AS not_flag,
    active IS NOT DISTINCT FROM trial AS eq_flag,
    active IS DISTINCT FROM trial AS ne_flag,
    coalesce(country IN ('FR', 'DE', 'AT'), false) AS in_flag,
    total_spent >= 100 AS big_flag,
    coalesce(country, shipping.carrier, 'unknown') AS place,
    concat(customer_id, country, status) AS tag
FROM stored_orders
