SELECT CASE grouping(county_or_parish, city, postal_code)
           WHEN 7 THEN 'all' WHEN 3 THEN 'county' WHEN 1 THEN 'city' ELSE 'postal' END AS geo_level,
    county_or_parish, city, postal_code, count(*) AS n_sales, median(close_price) AS median_price,
    median(close_price / living_area) AS median_price_per_sqft
FROM (SELECT * REPLACE (left(postal_code, 5) AS postal_code) FROM sales)
WHERE close_price > 0 AND living_area > 0
GROUP BY ROLLUP (county_or_parish, city, postal_code)
HAVING count(*) > 0
