WITH monthly AS (
    SELECT DISTINCT county_or_parish, year_month, 12 * year(close_date) + month(close_date) AS m,
        count(*) OVER (PARTITION BY county_or_parish, year_month) AS n_sales,
        median(close_price) OVER (PARTITION BY county_or_parish, year_month) AS median_price,
        median(close_price) OVER (PARTITION BY county_or_parish ORDER BY m RANGE 2 PRECEDING)
            AS median_3m
    FROM sales WHERE county_or_parish IS NOT NULL AND close_date IS NOT NULL AND close_price > 0
)
SELECT t.* EXCLUDE (m), 100 * (t.median_price / a.median_price - 1) AS mom_pct,
    100 * (t.median_price / b.median_price - 1) AS yoy_pct
FROM monthly t
LEFT JOIN monthly a ON a.county_or_parish = t.county_or_parish AND a.m = t.m - 1
LEFT JOIN monthly b ON b.county_or_parish = t.county_or_parish AND b.m = t.m - 12
