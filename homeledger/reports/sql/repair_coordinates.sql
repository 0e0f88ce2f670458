SELECT listing_key, latitude, longitude,
    CASE WHEN latitude BETWEEN 30 AND 43 AND longitude BETWEEN 114 AND 125 THEN 'sign'
         WHEN longitude BETWEEN 30 AND 43 AND latitude BETWEEN -125 AND -114 THEN 'swap'
         WHEN area IS NOT NULL THEN 'postal_median'
         ELSE 'none' END AS repair,
    CASE repair WHEN 'sign' THEN latitude WHEN 'swap' THEN longitude ELSE north END AS new_latitude,
    CASE repair WHEN 'sign' THEN -longitude WHEN 'swap' THEN latitude ELSE east END AS new_longitude
FROM listings
LEFT JOIN (
    SELECT left(postal_code, 5) AS area, median(latitude) AS north, median(longitude) AS east
    FROM listings WHERE in_region GROUP BY area
) ON area = left(postal_code, 5)
WHERE in_region IS NOT TRUE
