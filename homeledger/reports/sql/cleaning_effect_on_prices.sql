WITH priced AS (FROM sales WHERE county_or_parish IS NOT NULL AND close_price IS NOT NULL)
SELECT county_or_parish, stage, count(kept) AS n_rows, median(kept) AS median_price,
    avg(kept) AS mean_price
FROM (
    SELECT county_or_parish, stage, if(
        stage = 'all' OR len(raised) = 0 AND (stage = 'unflagged'
            OR close_price BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])),
        close_price, NULL) AS kept
    FROM priced, unnest(['all', 'unflagged', 'inliers']) stages(stage),
        (SELECT quantile_cont(close_price, [0.25, 0.75]) AS q FROM priced WHERE len(raised) = 0)
)
GROUP BY ALL
