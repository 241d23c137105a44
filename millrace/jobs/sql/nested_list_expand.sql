SELECT row_id,
    [item.sku FOR item IN line_items] AS skus,
    line_items[3].sku AS third_sku,
    [[content.sku FOR content IN parcel.contents] FOR parcel IN shipping.parcels] AS parcel_skus
FROM stored_orders
