WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS n,
        row_number() OVER (PARTITION BY dataset ORDER BY month_date, listing_key, price) AS row_no
    FROM homes WHERE month_date IS NOT NULL
)
SELECT dataset, edge, if(edge = 'first', row_no, row_no - greatest(n - 5, 0))::INT AS place,
    listing_key, month_date, year_month, price, rate_30yr_fixed
FROM numbered, unnest(['first', 'last']) edges(edge)
WHERE place BETWEEN 1 AND 5
