SELECT dataset,
    row_number() OVER (
        PARTITION BY dataset ORDER BY median(price) DESC NULLS LAST, county_or_parish
    )::INT AS price_rank,
    county_or_parish, median(price) AS median_price
FROM homes
WHERE county_or_parish IS NOT NULL
GROUP BY dataset, county_or_parish
QUALIFY price_rank <= 10
