SELECT row_id,
    CAST(unnest(range(len(o.shipping.parcels))) AS INTEGER) AS pos,
    order_id, customer_id, line_items,
    {carrier: o.shipping.carrier} AS shipping,
    unnest(o.shipping.parcels) AS parcel
FROM stored_orders AS o
