WITH complete AS (
    SELECT row_no, place, measure, v
    FROM (SELECT row_number() OVER () AS row_no, * FROM sales) UNPIVOT (v FOR measure IN (
        close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
        bathrooms_total_integer, days_on_market, year_built))
    JOIN measures USING (measure)
    QUALIFY count(*) OVER (PARTITION BY row_no) = 9
),
ranked AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY v)
        + (count(*) OVER (PARTITION BY measure, v) - 1) / 2 AS mean_rank
    FROM complete
)
SELECT m.measure AS measure_a, n.measure AS measure_b, count(a.row_no) AS n_rows,
    if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS pearson,
    if(pearson IS NULL, NULL, corr(a.mean_rank, b.mean_rank)) AS spearman
FROM measures m JOIN measures n ON m.place < n.place
LEFT JOIN ranked a ON a.place = m.place
LEFT JOIN ranked b ON b.place = n.place AND b.row_no = a.row_no
GROUP BY m.measure, n.measure
