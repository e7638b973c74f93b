-- Each product's latest row, with the id of its city.
SELECT *, (SELECT min(id) FROM geo_cities WHERE cityname = city) AS geography_key
FROM (${product_deliveries})
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY product_id)
