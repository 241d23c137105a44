WITH parcels AS (
    SELECT row_id,
        CAST(unnest(range(len(shipping.parcels))) AS INTEGER) AS parcel_pos,
        unnest(shipping.parcels) AS parcel
    FROM stored_orders
), articles AS (
    SELECT row_id, parcel_pos,
        CAST(unnest(range(len(parcel.contents))) AS INTEGER) AS content_pos,
        unnest(parcel.contents) AS article
    FROM parcels
)
SELECT row_id, 1 AS level, parcel_pos, NULL AS content_pos, parcel.contents AS contents,
    NULL AS sku, NULL AS qty
FROM parcels
UNION ALL
SELECT row_id, 2, parcel_pos, content_pos, NULL, article.sku, article.qty
FROM articles
