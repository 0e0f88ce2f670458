SELECT dataset, count(extract_month) AS n_rows,
    count(*) FILTER (property_type = 'Residential') AS n_residential,
    100 * n_residential / nullif(n_rows, 0) AS residential_pct, 100 - residential_pct AS other_pct
FROM datasets LEFT JOIN stored_rows USING (dataset)
GROUP BY dataset
