SELECT listing_key, county_or_parish, close_price, list_price,
    CASE WHEN close_price > list_price THEN 'above'
         WHEN close_price < list_price THEN 'below'
         ELSE 'at' END AS side
FROM sales
WHERE close_price IS NOT NULL AND list_price IS NOT NULL
